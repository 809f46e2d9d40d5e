"""The studies. Each has functions on DataFrames, and jobs that take a session and a data folder.

A job that delivers files also takes ``output_dir``. Every study has a module ``sql`` that states
its results independently in DuckDB's SQL; the tests compare the two.
"""
