"""Publishing jobs: the views fact and the category tables.

These are the batch transforms from the raw store to Parquet.  Metrics
(row counts, reject counts) are gathered with `observe` during the write, so
publishing costs one pass over the input.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from viewtide.operators.categories import REJECT_REASONS, classify_lenient, classify_strict
from viewtide.operators.views import views_fact
from viewtide.plans import inputs
from viewtide.schemas import CATEGORY_TABLE, VIEWS_FACT
from viewtide.session import run_dir
from viewtide.sources.raw_store import latest_of_kind

log = logging.getLogger(__name__)

VIEWS_TABLE = "processed_views_data"

# The views fact in plain SQL over the raw_objects table (DuckDB dialect):
# latest copy per key, then one row per article of every item.
VIEWS_FACT_SQL = """
WITH ranked AS (
  SELECT project, body,
         row_number() OVER (PARTITION BY project, kind, key
                            ORDER BY fetched_at DESC, body DESC NULLS LAST) AS rn
  FROM raw_objects WHERE kind = 'views'
), docs AS (
  SELECT project, body FROM ranked
  WHERE rn = 1 AND body IS NOT NULL AND json_valid(body) AND json_type(body) = 'OBJECT'
    AND json_type(body, '$.items') = 'ARRAY'
), items AS (
  SELECT project, unnest(json_extract(body, '$.items[*]')) AS it FROM docs
), arts AS (
  SELECT project,
         concat_ws('-', json_extract_string(it, '$.year'), json_extract_string(it, '$.month'),
                   json_extract_string(it, '$.day')) AS date,
         unnest(json_extract(it, '$.articles[*]')) AS a
  FROM items WHERE json_type(it, '$.articles') = 'ARRAY'
)
SELECT project, date, json_extract_string(a, '$.article') AS article,
       CASE WHEN json_type(a, '$.views') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(a, '$.views') AS BIGINT) END AS views,
       CASE WHEN json_type(a, '$.rank') IN ('UBIGINT', 'BIGINT')
            THEN CAST(json_extract(a, '$.rank') AS BIGINT) END AS rank
FROM arts
"""
CATEGORY_FILE_ROWS = 10_000


def publish_views_fact(fact: DataFrame, path: str, table: str | None = VIEWS_TABLE) -> dict:
    """Replace the fact at `path` with Snappy Parquet and (re)register it as a table.

    Returns {"rows": n}, counted while writing.
    """
    obs = Observation("views_fact")
    observed = fact.observe(obs, F.count(F.lit(1)).alias("rows"))
    writer = observed.write.mode("overwrite").option("compression", "snappy").format("parquet")
    if table:
        writer.option("path", path).saveAsTable(table)
    else:
        writer.save(path)
    metrics = {"rows": obs.get["rows"]}
    log.info("views fact: %d rows written to %s", metrics["rows"], path)
    return metrics


def publish_category_table(
    classified: DataFrame, path: str, max_rows_per_file: int = CATEGORY_FILE_ROWS, with_key_flag: bool = False
) -> dict:
    """Write accepted strict rows in files of at most `max_rows_per_file`, replacing the folder.

    Returns documents found, rows written, rejects by reason and files written.
    """
    obs = Observation("category_table")
    counters = [F.count(F.lit(1)).alias("found"), F.count_if(F.col("reject_reason").isNull()).alias("written")]
    counters += [F.count_if(F.col("reject_reason") == r).alias(r) for r in REJECT_REASONS]
    observed = classified.observe(obs, *counters)
    (
        observed.where(F.col("reject_reason").isNull())
        .select(*CATEGORY_TABLE.fieldNames(), *(["title_from_key"] if with_key_flag else []))
        .write.mode("overwrite")
        .option("compression", "snappy")
        .option("maxRecordsPerFile", max_rows_per_file)
        .parquet(path)
    )
    metrics = dict(obs.get)
    spark = classified.sparkSession
    metrics["files"] = spark.read.parquet(path).select(F.col("_metadata.file_path")).distinct().count()
    log.info("category table: %s", metrics)
    return metrics


def run_build_views_fact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the latest views documents, publish the fact and return it as stored."""
    path = run_dir(spark, "views_fact")
    publish_views_fact(views_fact(inputs.raw(spark, data_dir)), path)
    return spark.read.schema(VIEWS_FACT).parquet(path)


def run_build_category_table(spark: SparkSession, data_dir: str, recover_titles: bool = False) -> DataFrame:
    """Strict category table: classify the latest category documents, publish, return."""
    docs = latest_of_kind(inputs.raw(spark, data_dir), "categories").select("project", "key", "body")
    path = run_dir(spark, "category_table")
    publish_category_table(classify_strict(docs, recover_titles), path, with_key_flag=recover_titles)
    return spark.read.parquet(path)


def run_build_category_table_recovered(spark: SparkSession, data_dir: str) -> DataFrame:
    """Strict table where documents without a normalised title take it from the key."""
    return run_build_category_table(spark, data_dir, recover_titles=True)


def publish_lenient_table(classified: DataFrame, path: str) -> dict:
    """Write the lenient table as one Snappy file in its own folder; count rejects."""
    obs = Observation("lenient_table")
    observed = classified.observe(
        obs,
        F.count_if(F.col("reject_reason").isNotNull()).alias("rejected"),
        F.count_if(F.col("reject_reason").isNull()).alias("written"),
    )
    (
        observed.where(F.col("reject_reason").isNull())
        .select("project", "article_title", "article_categories")
        .repartition(1)
        .write.mode("overwrite")
        .option("compression", "snappy")
        .parquet(path)
    )
    return dict(obs.get)


def run_build_category_table_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lenient category table: every page read, unknown titles kept as a sentinel."""
    docs = latest_of_kind(inputs.raw(spark, data_dir), "categories").select("project", "key", "body")
    path = run_dir(spark, "category_table_lenient")
    publish_lenient_table(classify_lenient(docs), path)
    return spark.read.parquet(path)
