"""Views-fact helpers shared by the list analytics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.dates import readable_date
from viewtide.operators.categories import title_category_sets


def dated(fact: DataFrame) -> DataFrame:
    """Fact rows whose date reads as a real date, with that date as `day`."""
    return fact.withColumn("day", readable_date(F.col("date"))).where(F.col("day").isNotNull())


def enrich(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Fact rows with the sorted category set of their title; null when the title has no row.

    A left join on (project, article = title): listed articles without
    categories stay.  Catalyst picks the join strategy from runtime sizes.
    """
    sets = title_category_sets(categories).withColumnRenamed("title", "article")
    return fact.join(sets, ["project", "article"], "left").select(
        "project", "date", "article", "views", "rank", "categories"
    )


def per_article_day(fact: DataFrame) -> DataFrame:
    """(project, article, day, v): greatest views per listed article-day, readable dates only."""
    return (
        dated(fact)
        .where(F.col("article").isNotNull() & F.col("views").isNotNull())
        .groupBy("project", "article", "day")
        .agg(F.max("views").alias("v"))
    )


def article_day_views(fact: DataFrame) -> DataFrame:
    """(project, article, day, views): summed views of each listed article-day, readable dates only.

    Rows are dealt out by article before they are grouped: published files
    are so compact that the groups of one file would fill a task's memory.
    """
    listed = dated(fact).where(F.col("article").isNotNull()).select("project", "article", "day", "views")
    return listed.repartition("project", "article").groupBy("project", "article", "day").agg(F.sum("views").alias("views"))
