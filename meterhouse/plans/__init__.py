"""Batch jobs.

Each job has an entry point ``job(spark, data_dir, ...)`` that reads the input tables in ``data_dir``.
The transformations take DataFrames or a ``Warehouse``, so they can also run on stored layers.
"""
