"""viewtide: page-view and topic-trend analytics on Spark.

The package turns a raw store of daily most-viewed lists and per-article
category documents (plus an optional raw page-request log) into Parquet
tables and trend reports.  Every job is a DataFrame plan: Catalyst does the
pushdown and pruning, Spark does the shuffles, and Python only runs where a
per-group algorithm has no built-in equivalent.

Layout:
  functions/  Column expressions (dates, titles, JSON checks, keys).
  sources/    Table readers, the append-only raw store, file import, transports.
  operators/  DataFrame -> DataFrame building blocks (flatten, parse, dedupe, rank).
  plans/      Whole jobs and reports built from the operators.
  streaming/  Structured Streaming versions of the incremental jobs.
"""

__all__ = ["functions", "sources", "operators", "plans", "streaming"]
