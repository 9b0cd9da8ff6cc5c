"""Structured Streaming pipelines for incremental table updates and request serving."""
