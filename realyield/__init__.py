"""Spark jobs that compare returns on savings with inflation and the dollar."""

__version__ = "0.1.0"
