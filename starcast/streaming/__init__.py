"""Structured Streaming jobs that incrementally update tables, predictions and error metrics."""
