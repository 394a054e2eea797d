"""Errors, spikes and incidents."""
