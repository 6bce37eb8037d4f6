"""millrace: Spark jobs for loading, counting, summarising and auditing tables and file streams.

The package is a set of plain functions from DataFrames (or paths) to DataFrames:

* ``sources``   readers for CSV, JSON, text, Parquet and REST resources
* ``sinks``     Parquet/CSV/text writers, keyed upsert tables and the audit log
* ``functions`` column expressions shared by the jobs (key extraction, dates, JSON checks)
* ``operators`` batch transformations: data-quality checks, key counts, sales, releases,
                product events, character profiles, audit-log analytics, connected components
* ``streaming`` Structured Streaming readers, sinks and stateful operators
* ``plans``     ready-to-run jobs that bind the operators to a folder of Parquet tables
"""

__all__ = ["session"]
