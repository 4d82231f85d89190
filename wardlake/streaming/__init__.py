"""Structured Streaming jobs. Every `start_*` function returns the running `StreamingQuery`."""
