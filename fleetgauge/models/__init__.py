"""Models trained on the telemetry. All training and scoring runs on Spark; only coefficients leave the executors."""
