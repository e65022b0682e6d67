"""Example-based tests: a few synthetic input rows per query, with hand-written expected results."""
