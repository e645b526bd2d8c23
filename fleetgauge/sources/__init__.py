"""Telemetry sources: Parquet and text files, the cleaned archive and relational databases."""
