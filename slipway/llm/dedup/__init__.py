"""Corpus deduplication for lines, passages, documents and embeddings."""
