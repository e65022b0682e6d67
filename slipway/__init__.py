"""Shop, payment and booking analytics for a members' club, on Apache Spark."""

__version__ = "0.1.0"
