"""Structured Streaming jobs that keep order lines, stock and totals current."""
