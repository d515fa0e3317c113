"""Batch jobs, organized by domain.

Each module contains transformations that take and return DataFrames, plus a
``run_NAME(spark, data_dir, ...)`` entry point per job that reads the input tables, writes any
outputs and returns the result.
"""
