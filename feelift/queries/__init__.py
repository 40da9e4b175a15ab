"""Predefined queries. Each takes a SparkSession and the raw data directory.

Most also accept an ``ExperimentConfig``. Queries that write tables accept an ``output_dir``,
which defaults to a new directory under ``spark.checkpoint.dir``.
"""
