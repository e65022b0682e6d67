"""Structured Streaming jobs that update tables incrementally.

No job uses a watermark, so late rows are never dropped. Results are independent of micro-batch
boundaries and job restarts.
"""
