"""Audience size, user retention and identity resolution."""
