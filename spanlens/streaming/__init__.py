"""Structured Streaming jobs for the article enrichment service."""
