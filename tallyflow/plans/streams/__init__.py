"""Streaming jobs that run over a stored topic."""
