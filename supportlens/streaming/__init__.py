"""Structured Streaming queries for curation, labeling, counting, validation and scoring."""
