"""Membership and customer history."""
