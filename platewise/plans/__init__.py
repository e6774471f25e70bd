"""Named queries. Each takes ``(spark, input_dir)``, applies a report to the input tables and returns a DataFrame."""
