"""shoplake: e-commerce data jobs on Spark.

Batch and streaming jobs for a shop's catalog, user events and user
registrations, written against the public DataFrame / SQL / Structured
Streaming API so that Catalyst plans them and they scale with the cluster.

Layout:
    sources/    readers and writers (CSV, Parquet tables, message logs, JDBC)
    functions/  column expressions (payload decoding, JSON parsing, UTC dates)
    operators/  DataFrame -> DataFrame building blocks
    plans/      end-to-end jobs that read named tables from a folder
    streaming/  streaming runners and the streaming jobs
"""

__all__ = ["schemas", "session"]
