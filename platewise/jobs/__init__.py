"""Batch jobs that write their results to storage.

Each job takes ``(spark, input_dir, output_dir)`` and returns its result as read back from storage. If
``output_dir`` is omitted, it writes to a new directory under ``spark.checkpoint.dir``. Jobs never modify their
inputs and are safe to rerun after an interruption at any point.
"""
