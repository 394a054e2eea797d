"""Revenue, items and attribution."""
