"""Batch jobs. Each takes a SparkSession and the input table directory, and returns its result as a DataFrame.

Jobs that write output also accept ``output_dir``, which defaults to a new directory under ``spark.checkpoint.dir``.
"""
