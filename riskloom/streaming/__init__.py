"""Structured Streaming jobs. Each job recovers from a restart without losing or duplicating rows."""
