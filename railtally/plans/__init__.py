"""Batch jobs. Each takes a SparkSession and an input directory, composes operators, and returns its result.

Jobs that publish tables also take `output_dir`, which defaults to a scratch directory. Jobs that
process months independently take `period` ('yyyy-MM') to restrict the run to a single month.
"""
