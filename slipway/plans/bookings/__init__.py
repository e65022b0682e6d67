"""Booking feed event processing and the resulting reports and worksheets."""
