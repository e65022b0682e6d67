"""Predictive models. Each is trained only on data available before the period it scores."""
