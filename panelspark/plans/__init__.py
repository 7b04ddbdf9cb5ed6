"""Batch jobs over the fund tables.

A job takes a SparkSession and the input table directory, and returns a DataFrame. Jobs that write output
also take ``output_dir``, which defaults to the session's shared scratch directory. The ``sql``
directory has DuckDB SQL equivalents of many jobs, and the tests compare their results.
"""
