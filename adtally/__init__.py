"""Reporting, billing and audience analytics over ad-buying logs, on Spark."""

__version__ = "0.1.0"
