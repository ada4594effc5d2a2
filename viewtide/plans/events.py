"""Events: groups of article spikes that are close in time and topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.functions.dates import iso_day
from viewtide.operators.categories import distinct_memberships
from viewtide.operators.components import connected_components
from viewtide.plans import inputs
from viewtide.plans.lists import spike_detection
from viewtide.session import staged


def specific_categories(categories: DataFrame, most_percent: int = 1) -> DataFrame:
    """(project, title, category) for categories that at most `most_percent` % of the project's titles carry."""
    members = distinct_memberships(categories)
    titles = categories.groupBy("project").agg(F.count_distinct("title").alias("titles"))
    carried = members.groupBy("project", "category").agg(F.count(F.lit(1)).alias("carried"))
    specific = carried.join(titles, "project").where(F.col("carried") * 100 <= F.col("titles") * most_percent)
    return members.join(specific.select("project", "category"), ["project", "category"])


def trending_events(spikes: DataFrame, categories: DataFrame, most_percent: int = 1) -> DataFrame:
    """One row per event: its lead spike, span and size.

    Two spikes (project, article, date, views) are linked when they are at most
    one day apart and have the same article or share a specific category; an
    event is a connected set of them.  Spikes are linked to a node for each of
    their topics and days, and such nodes to those of the next day, so a topic
    with n spikes costs n links, not all pairs.
    """
    spark = spikes.sparkSession
    spikes = staged(spark, spikes.select("project", "article", F.col("date").cast("date").alias("day"), "views"), "spikes")

    def node(kind: int, name: str):
        return F.struct("project", F.lit(kind).alias("kind"), F.col(name).alias("name"), "day")

    # Kinds of nodes: 0 a spike, 1 an article as a topic, 2 a category as a topic.
    members = specific_categories(categories, most_percent).withColumnRenamed("title", "article")
    by_category = spikes.join(members, ["project", "article"]).select(node(0, "article").alias("a"), node(2, "category").alias("b"))
    links = staged(spark, spikes.select(node(0, "article").alias("a"), node(1, "article").alias("b")).unionAll(by_category), "links")
    topics = links.select("b").distinct()
    day_before = F.col("b").withField("day", F.date_sub("b.day", 1))
    following = topics.select(day_before.alias("a"), "b").join(topics.select(F.col("b").alias("a")), "a").select("a", "b")
    events = connected_components(spark, links.unionAll(following)).where("node.kind = 0")

    lead = F.min(F.struct((-F.col("views")).alias("minus_views"), "day", "article"))
    return (
        events.select("component", F.col("node.project").alias("project"), F.col("node.name").alias("article"), F.col("node.day").alias("day"))
        .join(spikes, ["project", "article", "day"])
        .groupBy("project", "component")
        .agg(
            lead.alias("lead"), F.min("day").alias("first"), F.max("day").alias("last"), F.count_distinct("article").alias("n_articles"),
            F.count(F.lit(1)).alias("n_spikes"), F.sum("views").alias("total_views"),
        )
        .select(
            "project", F.col("lead.article").alias("lead_article"), iso_day(F.col("lead.day")).alias("lead_date"),
            iso_day(F.col("first")).alias("start_date"), iso_day(F.col("last")).alias("end_date"), "n_articles", "n_spikes", "total_views",
        )
    )


def run_trending_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_events(spike_detection(inputs.fact(spark, data_dir)), inputs.categories(spark, data_dir))
