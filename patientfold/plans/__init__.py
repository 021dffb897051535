"""Predefined jobs. Each takes a session and a directory of tables, composes operators and returns the result.

Jobs that write take an `output_dir`, which defaults to a new scratch directory.
"""
