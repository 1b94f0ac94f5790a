"""Batch jobs, organized by subject area.

A job is a function that takes `(spark, data_dir)`, reads tables from the data directory and
returns a DataFrame. Jobs that write tables also take an `output_dir`. Each job has a companion
function that runs the same logic on DataFrames, for use with other data sources.
"""
