"""Predefined jobs over a telemetry archive.

A job is a function that takes ``(spark, archive_folder)`` and returns a DataFrame. It combines operators, sources and
sinks using the settings in :mod:`signalyard.plans.settings`, and writes any output to a new subfolder of the shared
folder. Each job module has a companion ``<module>_sql.py`` with equivalent DuckDB queries for the tests.
"""
