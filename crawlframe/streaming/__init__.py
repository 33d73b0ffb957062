"""Structured Streaming jobs. Each stores its tables and checkpoint under one output folder."""
