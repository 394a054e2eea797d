"""Decoding, validating, publishing and auditing raw messages."""
