"""Batch jobs.

Every job takes a SparkSession and a ``source`` and returns its result as a DataFrame. ``source`` is
the directory containing the input tables; single-table jobs also accept a direct ``.parquet`` or
``.csv`` path. Jobs that write data also take an ``output`` location and publish a release there.
If ``output`` is omitted, they use a new directory in the cluster's shared scratch space.
"""
