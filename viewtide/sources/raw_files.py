"""Import a raw store kept as one file per key, with titles as file names.

Such stores name files `<project>/<key>`, and keys embed article titles as
typed, so names can start with `.` or `_`, hold `/`, `:`, `?`, `*`, `%`,
`[` or non-ASCII letters.  Spark's file sources skip hidden-looking names
and treat some characters as glob or escape syntax, so folders are listed and
files read with `pyarrow.fs`, both on the executors: no list of paths passes
through the driver.

A file system may not hold every key as a name (many stop at 255 bytes).  Such
files have any other name, and the folder `_manifest`, JSON lines of (path,
project, key) with paths relative to the store, says what they hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.session import staged

MANIFEST = "_manifest"
MANIFEST_SCHEMA = "path string, project string, key string"
LISTED = "path string, is_folder boolean, modified_at timestamp"
READ_AT_A_TIME = 64


def file_system(folder: str):
    """The `pyarrow` file system of a folder and the folder's path in it."""
    from pyarrow import fs

    system, base = fs.FileSystem.from_uri(folder)
    return system, base.rstrip("/")


def list_raw_objects(spark: SparkSession, folder: str) -> DataFrame:
    """(path, modified_at) of every file at any depth, whatever its name, but the manifest; paths are relative to `folder`.

    Each round lists all folders of one depth, shared out among tasks.
    """

    def listed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs

        system, base = file_system(folder)
        for batch in batches:
            for inner in batch["path"]:
                found = system.get_file_info(fs.FileSelector(f"{base}/{inner}".rstrip("/")))
                rows = [(i.path[len(base) + 1 :], i.type == fs.FileType.Directory, i.mtime) for i in found]
                yield pd.DataFrame(rows, columns=["path", "is_folder", "modified_at"]).astype({"modified_at": "datetime64[us, UTC]"})

    folders, files = spark.createDataFrame([("",)], "path string"), None
    while not folders.isEmpty():
        found = staged(spark, folders.mapInPandas(listed, LISTED), "listing").where(F.col("path") != MANIFEST)
        here = found.where(~F.col("is_folder")).select("path", "modified_at")
        files = here if files is None else files.unionByName(here)
        folders = found.where("is_folder").select("path").repartition("path")
    return files


def read_raw_files(spark: SparkSession, folder: str) -> DataFrame:
    """One row per file of the store: project, key, body (null if unreadable), modified_at."""

    def read(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        system, base = file_system(folder)

        def body(path: str) -> str | None:
            try:
                with system.open_input_stream(f"{base}/{path}", compression=None) as file:
                    return file.read().decode("utf-8")
            except (OSError, UnicodeDecodeError):
                return None

        for batch in batches:
            for at in range(0, len(batch), READ_AT_A_TIME):
                part = batch.iloc[at : at + READ_AT_A_TIME]
                yield part.assign(body=[body(path) for path in part["path"]])

    system, base = file_system(folder)
    files = list_raw_objects(spark, folder).repartition("path")
    bodies = files.mapInPandas(read, "path string, modified_at timestamp, body string")
    project, key = F.split_part("path", F.lit("/"), F.lit(1)), F.expr("substr(path, locate('/', path) + 1)")
    if system.get_file_info(f"{base}/{MANIFEST}").type.name == "NotFound":
        return bodies.select(project.alias("project"), key.alias("key"), "body", "modified_at")
    named = spark.read.schema(MANIFEST_SCHEMA).json(f"{folder.rstrip('/')}/{MANIFEST}")
    found = bodies.join(named.withColumnsRenamed({"project": "own_project", "key": "own_key"}), "path", "left")
    return found.select(F.coalesce("own_project", project).alias("project"), F.coalesce("own_key", key).alias("key"), "body", "modified_at")
