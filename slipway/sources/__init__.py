"""Declared schemas, table readers, and parsers for raw API responses and webhooks."""
