"""Bring the raw store up to date in one run.

Everything that `refresh_plan` finds missing or stale is requested from the
services.  The top lists stored that way name articles that the store may not
know yet, so their category documents are requested next.  Usable answers are
appended to the raw store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.documents import parses_as_object
from viewtide.functions.keys import category_key, views_key
from viewtide.operators.views import first_item_titles
from viewtide.plans import inputs
from viewtide.plans.ingest import AS_OF, MAX_AGE_DAYS, object_state, refresh_plan
from viewtide.session import run_dir, staged
from viewtide.sources.raw_store import RawStore
from viewtide.sources.transport import ServiceTransport, replayed_service


def _holds_document() -> Column:
    """Whether an answer may be stored: a non-empty object for top lists, any body for categories."""
    views = parses_as_object(F.col("answer")) & (F.size(F.json_object_keys("answer")) > 0)
    usable = (F.col("http_status") == 200) & F.when(F.col("kind") == "views", views).otherwise(F.col("answer").isNotNull())
    return F.coalesce(usable, F.lit(False))


def _asked(items: DataFrame, kind: str, transport: ServiceTransport) -> DataFrame:
    """The items (project, kind, item) of one kind with their answers."""
    path = F.replace("item", F.lit("-"), F.lit("/")) if kind == "views" else F.col("item")
    answers = transport.fetch(items.where(F.col("kind") == kind).withColumn("path", path), kind, "path")
    return answers.select("project", "kind", "item", "http_status", "attempts", _holds_document().alias("stored"), "answer")


def catch_up_store(
    requests: DataFrame, backfills: DataFrame, raw: DataFrame, transport: ServiceTransport, as_of: str = AS_OF, max_age_days: int = MAX_AGE_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Request what is missing or stale; return (report, rows for the raw store).

    The report has one row per request: (project, kind, item, http_status,
    attempts, stored).  No item is requested twice.
    """
    spark = raw.sparkSession
    plan = staged(spark, refresh_plan(requests, backfills, raw, as_of, max_age_days).select("project", "kind", "item"), "refresh_plan")
    lists = _asked(plan, "views", transport)
    titles = first_item_titles(lists.where("stored").select("project", F.col("answer").alias("body"))).withColumn("key", category_key(F.col("title")))
    documents = raw.where(F.col("kind") == "categories")
    named = object_state(documents, titles, as_of, max_age_days).where("state != 'fresh'").select("project", F.lit("categories").alias("kind"), F.col("title").alias("item"))
    looked_up = _asked(plan.where("kind = 'categories'").unionByName(named).distinct(), "categories", transport)
    answers = lists.unionByName(looked_up)
    key = F.when(F.col("kind") == "views", views_key(F.to_date("item"))).otherwise(category_key(F.col("item")))
    stored = answers.where("stored").select(
        "project", "kind", key.alias("key"), F.col("answer").alias("body"), F.lit(as_of).cast("timestamp").alias("fetched_at")
    )
    return answers.select("project", "kind", "item", "http_status", "attempts", "stored"), stored


def run_catch_up_store(spark: SparkSession, data_dir: str, transport: ServiceTransport | None = None) -> DataFrame:
    """Catch up from `transport` (default: the recorded answers), append what it gave and return the report."""
    store = RawStore(spark, [f"{data_dir.rstrip('/')}/raw_objects.parquet"], run_dir(spark, "catch_up_store")).ensure()
    report, stored = catch_up_store(
        inputs.table(spark, data_dir, "ingest_requests"),
        inputs.table(spark, data_dir, "backfill_requests"),
        store.read(),
        transport or replayed_service(inputs.table(spark, data_dir, "api_responses")),
    )
    report = staged(spark, report, "catch_up_report")
    store.append(stored)
    return report
