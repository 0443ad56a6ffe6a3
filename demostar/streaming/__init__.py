"""Extract-by-extract loading with Structured Streaming."""
