"""Data retention and compaction."""
