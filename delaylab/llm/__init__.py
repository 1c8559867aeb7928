"""Prepare text corpora and embeddings as training data for language models."""
