"""Generic DataFrame operators with no club-specific business logic.

Each returns exact results and keeps work distributed across the cluster, even under heavy key skew.
"""
