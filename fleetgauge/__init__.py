"""Workload, storage and hardware analytics for fleets of data warehouse clusters, built on Spark."""

__version__ = "0.1.0"
