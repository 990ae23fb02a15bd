"""Household segmentation and campaign analytics on Spark DataFrames.

Operators live in :mod:`basketry.operators` and are plain functions from
DataFrames to a DataFrame.  :mod:`basketry.plans` wires them into jobs that read
the retail source tables from a directory, :mod:`basketry.streaming` keeps
aggregates current from a transaction stream.
"""

__all__ = ["__version__"]

__version__ = "0.1.0"
