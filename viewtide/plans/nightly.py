"""The whole flow in one run: ingest, rebuild both tables, report each day's topics.

Tables live in a named catalog database.  A run writes a new version of each
table and points the table's name at it once it is complete, so readers never
see half a table.  The views fact is partitioned by month; `listed_between`
reads only the months that a period touches.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.dates import iso_day, readable_date
from viewtide.operators.categories import category_table, title_category_sets
from viewtide.operators.facts import article_day_views, dated
from viewtide.operators.ranking import top_k
from viewtide.operators.views import views_fact
from viewtide.plans import inputs
from viewtide.plans.build import VIEWS_TABLE
from viewtide.plans.ingest import daily_ingest
from viewtide.session import run_dir, staged
from viewtide.sources.raw_store import RawStore
from viewtide.sources.transport import RecordedTransport, ServiceTransport

DATABASE = "page_views"
CATEGORIES_TABLE = "processed_category_data"
OUTCOMES_TABLE = "ingest_outcomes"


def publish_version(rows: DataFrame, name: str, folder: str, database: str = DATABASE, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Write `rows` as the newest version of table `name` below `folder`; return the table as readers now find it.

    The database is made if it is not there.  Earlier versions leave the
    catalog, but their files stay for whoever still reads them.
    """
    spark = rows.sparkSession
    version = f"{name}__{uuid.uuid4().hex[:12]}"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    earlier = [t.tableName for t in spark.sql(f"SHOW TABLES IN {database} LIKE '{name}__*'").collect()]
    writer = rows.write.format("parquet").option("compression", "snappy").option("path", f"{folder.rstrip('/')}/{version}")
    (writer.partitionBy(*partition_by) if partition_by else writer).saveAsTable(f"{database}.{version}")
    spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS SELECT * FROM {database}.{version}")
    for table in earlier:
        spark.sql(f"DROP TABLE IF EXISTS {database}.{table}")
    return spark.table(f"{database}.{name}")


def publish_fact(fact: DataFrame, folder: str, database: str = DATABASE) -> DataFrame:
    """Publish the views fact with `month`, the year times 100 plus the month, null for dates that do not read as one."""
    day = readable_date(F.col("date"))
    by_month = fact.withColumn("month", F.year(day) * 100 + F.month(day))
    return publish_version(by_month.repartition("month", "project"), VIEWS_TABLE, folder, database, ("month",))


def listed_between(fact: DataFrame, first: str, last: str) -> DataFrame:
    """Rows of the published fact listed from `first` to `last`, both YYYY-MM-DD and included, with their `day`."""
    months = [int(day[:4]) * 100 + int(day[5:7]) for day in (first, last)]
    return dated(fact.where(F.col("month").between(*months))).where(F.col("day").between(F.to_date(F.lit(first)), F.to_date(F.lit(last))))


def topics_of_days(days: DataFrame, fact: DataFrame, categories: DataFrame, k: int = 10) -> DataFrame:
    """The k categories with the most listed views on each of `days` (project, day)."""
    wanted = days.select("project", F.date_format("day", "yyyyMM").cast("int").alias("month"), iso_day(F.col("day")).alias("iso")).distinct()
    listed = dated(fact).withColumn("iso", iso_day(F.col("day"))).join(wanted, ["project", "month", "iso"], "left_semi")
    sets = title_category_sets(categories).withColumnRenamed("title", "article")
    rows = article_day_views(listed).join(sets, ["project", "article"]).select("project", iso_day(F.col("day")).alias("date"), "views", F.explode("categories").alias("category"))
    totals = rows.groupBy("project", "date", "category").agg(
        F.coalesce(F.sum("views"), F.lit(0)).alias("total_views"), F.count(F.lit(1)).alias("n_articles")
    )
    ranked = top_k(totals, ["project", "date"], [F.desc("total_views"), F.asc("category")], k, rank_type="int")
    return ranked.select("project", "date", "rank", "category", "total_views", "n_articles")


def nightly_trend_run(
    requests: DataFrame, store: RawStore, transport: RecordedTransport | ServiceTransport, folder: str, database: str = DATABASE
) -> DataFrame:
    """Run every request, replace the published tables and report the topics of each day that a request got.

    Fetched objects are appended to `store`, the outcome of each request is
    published too.  A second run finds the days stored and reports the same.
    """
    spark = requests.sparkSession
    outcomes, stored = daily_ingest(requests, store.read(), transport)
    outcomes = publish_version(outcomes, OUTCOMES_TABLE, folder, database)
    store.append(stored)
    fact = publish_fact(views_fact(store.read()), folder, database)
    categories = publish_version(category_table(store.read()), CATEGORIES_TABLE, folder, database)
    days = outcomes.where("status_code = 200").select("project", F.to_date("date").alias("day"))
    return staged(spark, topics_of_days(days, fact, categories), "topics")


def run_nightly_trend_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run over the recorded answers of the folder."""
    folder = run_dir(spark, "nightly")
    store = RawStore(spark, [f"{data_dir.rstrip('/')}/raw_objects.parquet"], f"{folder}/raw_store").ensure()
    transport = RecordedTransport(inputs.table(spark, data_dir, "api_responses"))
    return nightly_trend_run(inputs.table(spark, data_dir, "ingest_requests"), store, transport, f"{folder}/tables")
