"""DataFrame transformations and table maintenance operations."""
