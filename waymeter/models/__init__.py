"""Model training, inference and evaluation jobs for activity data."""
