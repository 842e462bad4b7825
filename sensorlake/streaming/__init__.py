"""Structured Streaming jobs: the lake zones fed from the log, and live latest readings."""
