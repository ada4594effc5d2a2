"""Shared input loading for the job runners."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from viewtide.operators.categories import category_table
from viewtide.operators.views import views_fact
from viewtide.session import use_utc
from viewtide.sources.tables import read_table


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, data_dir, name)


def raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "raw_objects")


def hits(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "page_hits")


def fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """The views fact derived from the raw store of the folder."""
    return views_fact(raw(spark, data_dir))


def categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict category table derived from the raw store of the folder."""
    return category_table(raw(spark, data_dir))
