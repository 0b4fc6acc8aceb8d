"""Structured Streaming ingestion: landed files merged micro-batch by micro-batch."""
