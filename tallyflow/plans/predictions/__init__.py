"""Training models and evaluating them on held-out events."""
