"""Readers and writers for input tables, topics, keyed tables, logs and scratch space."""
