"""Feature preparation, training, scoring and inspection of the delay models."""
