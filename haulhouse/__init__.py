"""Spark jobs for a delivery fleet's data warehouse, audits, reports and streaming tables.

Each domain package contains DataFrame transformations and a ``jobs`` module whose entry points
take a SparkSession and the directory of the source tables.
"""

__version__ = "0.1.0"
