"""Batch jobs. Each takes a SparkSession and a data directory, composes operators and returns its main result.

Jobs that write tables also accept ``output_dir``, which defaults to a new subdirectory of the shared directory. The
``run_*`` functions run the same end-to-end jobs on inputs given as DataFrames or as CSV or Parquet paths.
"""
