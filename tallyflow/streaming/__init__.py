"""Structured Streaming jobs that consume the event topic, and their runtime."""
