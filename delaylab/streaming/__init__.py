"""Structured Streaming jobs. Each returns a writer that ``runner`` runs once or continuously."""
