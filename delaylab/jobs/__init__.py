"""Batch jobs that orchestrate sources, operators and models. All locations are passed in."""
