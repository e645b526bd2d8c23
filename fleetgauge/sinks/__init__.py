"""Output sinks for gauge lines, time-series points, history tables and relational databases."""
