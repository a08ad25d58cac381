"""Spark-native processing of supplier EDI mailbox traffic.

The package ingests landed mailbox responses (event pages and message
bodies), shreds the JSON and XML they carry into typed DataFrames, and
reconciles order responses, despatch advices and status reports with
purchase orders.  Every operator is a function over whole DataFrames;
only the jobs in :mod:`edi_spark.plans.jobs` and :mod:`edi_spark.streaming`
write anything.
"""

from edi_spark.sources.tables import Tables, load_tables

__all__ = ["Tables", "load_tables"]
