"""Ready-to-run jobs. Each takes a SparkSession and a telemetry directory and returns a DataFrame.

Jobs that write data accept an `output` directory, which defaults to a new directory under `spark.checkpoint.dir`. Each
module has a companion `<module>_sql.py` with DuckDB reference queries that the tests compare job results against.
"""
