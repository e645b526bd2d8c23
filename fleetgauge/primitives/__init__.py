"""Skew-tolerant DataFrame primitives for data dominated by a single cluster, table or query.

They depend only on the telemetry key columns and are composed by the operators.
"""
