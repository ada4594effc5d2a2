"""Read the input tables of a data folder with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.schemas import TABLES


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One input table; the declared schema keeps the scan to the listed columns."""
    return spark.read.schema(TABLES[name]).parquet(table_path(data_dir, name))
