"""Predefined queries. Each takes a session and a directory of ``NAME.parquet`` tables and returns a DataFrame.

They run the operators, reports and jobs with default parameters. Queries that write output use a new
subdirectory of the shared directory. ``sql/`` holds independent reference implementations for the tests.
"""
