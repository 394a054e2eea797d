"""Dashboard queries: charts, rankings, live metrics and search."""
