"""Category membership over time, from the successive stored copies of each document.

The raw store keeps every refresh of a category document, so memberships
can be turned into validity intervals and views can be grouped by the
membership that was stored on their own day instead of the latest one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions.dates import iso_day
from viewtide.operators.categories import classify_strict
from viewtide.operators.facts import article_day_views
from viewtide.plans import inputs


def accepted_copies(raw: DataFrame) -> DataFrame:
    """Accepted copies per (project, key) in fetched_at order, with their name sets.

    Identical repeats count once; of copies written at the same instant the
    greatest body wins.  Output: project, key, idx (1-based among accepted
    copies), fetched_at, next_at (of the next accepted copy), title, names
    (distinct non-null category names).
    """
    copies = (
        raw.where(F.col("kind") == "categories")
        .groupBy("project", "key", "fetched_at")
        .agg(F.max("body").alias("body"))
    )
    classified = classify_strict(copies.select("project", "key", "body", "fetched_at"))
    accepted = classified.where(F.col("reject_reason").isNull()).select(
        "project",
        "key",
        "fetched_at",
        "title",
        F.array_distinct(F.filter("categories", lambda c: c.isNotNull())).alias("names"),
    )
    w = Window.partitionBy("project", "key").orderBy("fetched_at")
    return accepted.withColumn("idx", F.row_number().over(w)).withColumn("next_at", F.lead("fetched_at").over(w))


def category_history(raw: DataFrame) -> DataFrame:
    """Validity intervals of each (title, category) membership."""
    copies = accepted_copies(raw)
    members = copies.select("project", "key", "idx", "fetched_at", "next_at", "title", F.explode("names").alias("category"))
    w = Window.partitionBy("project", "key", "category").orderBy("idx")
    runs = members.withColumn("run", F.col("idx") - F.row_number().over(w))
    spans = runs.groupBy("project", "key", "category", "run").agg(
        F.min(F.struct("idx", "fetched_at", "title")).alias("first"), F.max(F.struct("idx", "next_at")).alias("last")
    )
    return spans.select(
        "project",
        F.col("first.title").alias("title"),
        "category",
        F.col("first.fetched_at").alias("valid_from"),
        F.col("last.next_at").alias("valid_to"),
    )


def category_change_log(raw: DataFrame) -> DataFrame:
    """Names added or removed between successive accepted copies of each document."""
    copies = accepted_copies(raw)
    cur = copies.select("project", "key", "idx", F.explode("names").alias("category"), F.lit(True).alias("now"))
    prev = copies.select(
        "project", "key", (F.col("idx") + 1).alias("idx"), F.explode("names").alias("category"), F.lit(True).alias("before")
    )
    diff = cur.join(prev, ["project", "key", "idx", "category"], "full").where(
        F.col("now").isNull() | F.col("before").isNull()
    )
    newer = copies.select("project", "key", "idx", F.col("fetched_at").alias("changed_at"), "title")
    return diff.join(newer, ["project", "key", "idx"]).where(F.col("idx") > 1).select(
        "project",
        "key",
        "title",
        "changed_at",
        "category",
        F.when(F.col("now").isNotNull(), "added").otherwise("removed").alias("change"),
    )


def views_asof_categories(fact: DataFrame, history: DataFrame) -> DataFrame:
    """Category totals per day using the membership stored at the end of that day.

    A day whose instant falls before any interval of the title takes the
    earliest intervals that start after it.  A title's intervals stand in one
    row, so a listed day meets them once and not once for each category.
    """
    held = history.groupBy("project", F.col("title").alias("article")).agg(
        F.collect_set(F.struct("valid_from", "valid_to", "category")).alias("held")
    )
    at = F.to_timestamp(F.date_add("day", 1))
    holding = F.filter("held", lambda h: (h["valid_from"] <= at) & (h["valid_to"].isNull() | (h["valid_to"] > at)))
    later = F.filter("held", lambda h: h["valid_from"] > at)
    first_later = F.filter("later", lambda h: h["valid_from"] == F.col("first_after"))
    rows = article_day_views(fact).join(held, ["project", "article"])
    rows = rows.select("project", "day", "views", holding.alias("holding"), later.alias("later"))
    rows = rows.withColumn("first_after", F.array_min(F.transform("later", lambda h: h["valid_from"])))
    picked = F.when(F.size("holding") > 0, F.col("holding")).otherwise(first_later)
    return (
        rows.select("project", "day", "views", F.explode(F.array_distinct(picked["category"])).alias("category"))
        .groupBy("project", iso_day(F.col("day")).alias("date"), "category")
        .agg(F.sum("views").alias("views"), F.count(F.lit(1)).alias("n_articles"))
    )


def run_category_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_history(inputs.raw(spark, data_dir))


def run_category_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_change_log(inputs.raw(spark, data_dir))


def run_views_asof_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = inputs.raw(spark, data_dir)
    return views_asof_categories(inputs.fact(spark, data_dir), category_history(raw))
