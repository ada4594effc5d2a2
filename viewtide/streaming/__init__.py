"""Structured Streaming jobs.

Every job reads an append-only table folder as a file stream, keeps its
progress in a checkpoint folder, and writes through a sink that is safe to
replay: the Parquet file sink (exactly-once through its log) or a
`foreachBatch` upsert whose result does not depend on how often a batch runs.
"""
