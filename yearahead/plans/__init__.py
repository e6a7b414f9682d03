"""Predefined jobs that run on a directory of input tables.

Every job takes ``(spark, data_dir)`` and returns a DataFrame. Jobs that also write output take an
``output_dir``; if omitted, they create a directory under ``spark.checkpoint.dir`` and log its path.
Pass the same ``output_dir`` to overwrite previous output or resume a previous run.
"""
