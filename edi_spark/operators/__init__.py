"""Operators: pure functions from DataFrames to DataFrames.

Nothing here writes or collects.  Jobs in :mod:`edi_spark.plans` compose
the operators and decide what to persist and where to write.
"""
