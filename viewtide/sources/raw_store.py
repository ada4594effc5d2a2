"""The raw store: an append-only table of landed documents.

Each row is one write of one object: (project, kind, key, body, fetched_at).
A key recurs when it is refreshed and when the same object is appended twice,
so every reader resolves "the latest copy": greatest fetched_at, ties broken
by the greatest body with a null body lowest.  The resolution is a single
aggregate, which leaves one copy of a key in each task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.schemas import RAW_OBJECTS

OBJECT_KEY = ("project", "kind", "key")


def latest_copies(raw: DataFrame, by: Sequence[str] = OBJECT_KEY) -> DataFrame:
    """One row per object with body and fetched_at of its latest copy.

    Also returns `copies` (rows of the object, identical repeats included) and
    `first_fetched_at`.
    """
    newest = F.max(F.struct(F.col("fetched_at"), F.col("body"))).alias("_newest")
    return raw.groupBy(*by).agg(
        newest,
        F.count(F.lit(1)).alias("copies"),
        F.min("fetched_at").alias("first_fetched_at"),
    ).select(
        *by,
        F.col("_newest.body").alias("body"),
        F.col("_newest.fetched_at").alias("fetched_at"),
        "first_fetched_at",
        "copies",
    )


def latest_of_kind(raw: DataFrame, kind: str) -> DataFrame:
    """Latest copy of every object of one kind (`views` or `categories`)."""
    return latest_copies(raw.filter(F.col("kind") == kind))


def written_by(raw: DataFrame, at: Column | str) -> DataFrame:
    """Rows written at or before a time: the store as it stood then."""
    at_col = F.lit(at).cast("timestamp") if isinstance(at, str) else at
    return raw.filter(F.col("fetched_at") <= at_col)


class RawStore:
    """A raw store made of read-only base tables plus one append-only folder.

    Ingest jobs never rewrite stored objects: new objects go to the append
    folder as new Parquet files, and readers see the union.
    """

    def __init__(self, spark: SparkSession, base_paths: Sequence[str], append_path: str | None = None):
        self.spark = spark
        self.base_paths = list(base_paths)
        self.append_path = append_path

    def ensure(self) -> "RawStore":
        """Create the append folder as an empty table if it does not exist yet."""
        if self.append_path:
            self.spark.createDataFrame([], RAW_OBJECTS).write.mode("append").parquet(self.append_path)
        return self

    def read(self) -> DataFrame:
        frames = [self.spark.read.schema(RAW_OBJECTS).parquet(p) for p in self.base_paths]
        if self.append_path:
            frames.append(self.spark.read.schema(RAW_OBJECTS).parquet(self.append_path))
        out = frames[0]
        for f in frames[1:]:
            out = out.unionByName(f)
        return out

    def appended(self) -> DataFrame:
        """Only the objects appended to this store's folder."""
        return self.spark.read.schema(RAW_OBJECTS).parquet(self.append_path)

    def append(self, rows: DataFrame) -> None:
        """Append objects; existing files are never touched."""
        if not self.append_path:
            raise ValueError("this raw store has no append folder")
        rows.select(*RAW_OBJECTS.fieldNames()).write.mode("append").parquet(self.append_path)
