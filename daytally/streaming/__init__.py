"""The daily activity job on Structured Streaming."""
