"""Whole jobs over a source folder of tables, built from the operators.

Every job function takes ``(spark, source_dir)`` (plus optional output paths and
parameters) and returns a DataFrame. Jobs that must leave a table behind write
it, then return the table read back from storage.
"""
