"""Jobs take a session and a data directory, read tables, write outputs and return a DataFrame.

Each area has a `jobs` module. Next to it, one DuckDB `.sql` file per job defines the expected
result wherever SQL can express it; the tests validate the jobs against these reference queries.

Jobs never modify their input. Those that write take an `output_dir`, which defaults to a new
folder under the shared checkpoint folder.
"""
