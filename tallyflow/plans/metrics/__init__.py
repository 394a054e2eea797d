"""Building, loading and auditing the metrics tables."""
