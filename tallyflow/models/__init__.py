"""Models trained on event data: forecasting, recommendations, segmentation and fault analysis."""
