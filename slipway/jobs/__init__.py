"""Batch jobs that read inputs and maintain output tables. Each is safe to rerun after an interruption."""
