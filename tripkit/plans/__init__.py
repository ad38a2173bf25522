"""Runnable queries and jobs. Each takes ``(spark, data_dir)`` and returns a DataFrame.

``data_dir`` is a folder holding the named Parquet tables (``yellow_trips``,
``green_trips``, ``taxi_zones``, ...). Jobs that write place their output under the
shared folder named by ``spark.checkpoint.dir``.
"""
