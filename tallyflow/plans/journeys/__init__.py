"""Sessions, funnels and navigation."""
