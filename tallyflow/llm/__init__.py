"""Corpus preprocessing for LLM training: filtering, deduplication, tokenization and packing.

Spark handles scans, shuffles and joins; NumPy, DuckDB and the tokenizers process bounded batches
within Spark tasks. This package is pickled by value and shipped with the tasks, so executors need
those libraries installed but not tallyflow itself.
"""

import sys

from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])
