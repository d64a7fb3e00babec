"""Structured Streaming loads and their batch-versioned state store."""
