"""Directory ingest and reports maintained with Structured Streaming, and batch-wise decision merges."""
