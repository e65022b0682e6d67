"""Document scoring: language models and the quality classifier."""
