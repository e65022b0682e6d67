"""Exact keyword search over a corpus."""
