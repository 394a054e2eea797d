"""End-to-end workflows that combine streaming jobs with downstream batch processing."""
