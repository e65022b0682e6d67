"""Ingest webhooks and paginated API pulls into the order and payment tables."""
