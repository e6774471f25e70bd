"""Structured Streaming jobs that incrementally update stored tables as input files arrive.

Each job takes ``(spark, input_dir, output_dir, every)``. By default it processes all available files and returns its
table; given a trigger interval such as ``every="1 minute"``, it keeps running. Restarting with the same
``output_dir`` resumes from the last checkpoint.

Late data is never dropped, so no job sets a watermark. The kitchen aggregates are kept in Spark's state store. The
other jobs must update earlier results or aggregate a batch before joining it, which Spark's streaming operators do
not support, so they merge each micro-batch with the stored rows for the affected keys.
"""
