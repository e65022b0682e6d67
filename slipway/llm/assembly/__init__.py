"""Build training input from a cleaned corpus: token counting, source mixing and sequence packing."""
