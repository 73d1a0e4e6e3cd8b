"""Structured Streaming ingestion of landed extract files."""
