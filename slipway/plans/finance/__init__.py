"""Payments, the card provider's statement, revenue, and reconciliation between them."""
