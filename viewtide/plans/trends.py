"""Trend reports over the views fact and the category table.

The fact holds only each day's published top list, so an article absent from
a day has unknown views, not zero.  An article can carry several categories,
so category totals overlap.  Categories have no history here: past days are
grouped by the latest stored membership (see `history` for the as-of view).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions.dates import iso_day
from viewtide.operators.categories import distinct_memberships
from viewtide.operators.facts import dated, enrich
from viewtide.operators.ranking import top_k
from viewtide.plans import inputs

PERIOD_START = "2024-01-08"
PERIOD_END = "2024-01-14"


def trending_categories(
    fact: DataFrame, categories: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END, k: int = 10
) -> DataFrame:
    """Top k categories per project by listed views between start and end (inclusive)."""
    counted = dated(fact).where(F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")))
    members = distinct_memberships(categories).withColumnRenamed("title", "article")
    totals = (
        counted.select("project", "article", "views")
        .join(members, ["project", "article"])
        .groupBy("project", "category")
        .agg(F.sum("views").alias("total_views"), F.count_distinct("article").alias("n_articles"))
    )
    ranked = top_k(totals, ["project"], [F.desc("total_views"), F.asc("category")], k, rank_type="int")
    return ranked.select("project", "rank", "category", "total_views", "n_articles")


def top_articles_period(fact: DataFrame, start: str = PERIOD_START, end: str = PERIOD_END, k: int = 25) -> DataFrame:
    """Top k articles per project by summed listed views in a period."""
    rows = dated(fact).where(
        F.col("day").between(F.lit(start).cast("date"), F.lit(end).cast("date")) & F.col("article").isNotNull()
    )
    totals = rows.groupBy("project", "article").agg(
        F.sum("views").alias("total_views"),
        F.count_distinct("day").alias("days_listed"),
        F.min("rank").alias("best_rank"),
    )
    ranked = top_k(totals, ["project"], [F.desc("total_views"), F.asc("article")], k, rank_type="int")
    return ranked.select("project", "rank", "article", "total_views", "days_listed", "best_rank")


def weekly_top_articles(fact: DataFrame, k: int = 10) -> DataFrame:
    """Top k articles per project and ISO week (Monday start) by summed listed views."""
    rows = dated(fact).where(F.col("article").isNotNull())
    totals = (
        rows.withColumn("week_start", iso_day(F.date_trunc("week", F.col("day"))))
        .groupBy("project", "week_start", "article")
        .agg(F.sum("views").alias("total_views"), F.count_distinct("day").alias("days_listed"))
    )
    ranked = top_k(totals, ["project", "week_start"], [F.desc("total_views"), F.asc("article")], k, rank_type="int")
    return ranked.select("project", "week_start", "rank", "article", "total_views", "days_listed")


def _category_rows(enriched: DataFrame) -> DataFrame:
    """Enriched rows with a readable date, one row per category they carry."""
    return dated(enriched).select(
        "project", "day", "article", "views", F.explode("categories").alias("category")
    )


def monthly_top_categories(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Top k categories per project and calendar month by listed views."""
    totals = (
        _category_rows(enriched)
        .withColumn("month", F.date_format("day", "yyyy-MM"))
        .groupBy("project", "month", "category")
        .agg(F.sum("views").alias("total_views"), F.count_distinct("article").alias("n_articles"))
    )
    ranked = top_k(totals, ["project", "month"], [F.desc("total_views"), F.asc("category")], k, rank_type="int")
    return ranked.select("project", "month", "rank", "category", "total_views", "n_articles")


def _no_views() -> Column:
    """The views of a week in which nothing was listed."""
    return F.array_repeat(F.lit(0).cast("bigint"), 7)


def _every_week(weekly: DataFrame) -> DataFrame:
    """Give each category a row for every week from `first` to `last`, zeros where it was not listed.

    A listed week is repeated for the unlisted ones up to the next; the first
    one also for those before it.
    """
    by_week = Window.partitionBy("project", "category").orderBy("week")
    begin = F.when(F.row_number().over(by_week) == 1, F.trunc("first", "week")).otherwise(F.col("week"))
    end = F.coalesce(F.date_sub(F.lead("week").over(by_week), 7), F.trunc("last", "week"))
    repeated = weekly.withColumn("weeks", F.sequence(begin, end, F.expr("INTERVAL 7 DAYS"))).withColumn("each", F.explode("weeks"))
    views = F.when(F.col("each") == F.col("week"), F.col("views")).otherwise(_no_views())
    return repeated.select("project", "category", "first", "last", F.col("each").alias("week"), views.alias("views"))


def category_daily_trend(enriched: DataFrame) -> DataFrame:
    """Daily views per category over the project's whole listed span, with lag and 7-day mean.

    The span comes from each project's first and last readable date; a
    category gets every day of its project's span, 0 where nothing was listed.
    The seven days of a week, from Monday, share one row until the end, so
    grouping and ordering hold far fewer rows.  The days that a day is compared
    with lie in its own week or the one before.
    """
    span = dated(enriched).groupBy("project").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    weekdays = [F.coalesce(F.sum(F.when(F.weekday("day") == i, F.col("views"))), F.lit(0)) for i in range(7)]
    weekly = (
        _category_rows(enriched)
        .groupBy("project", "category", F.trunc("day", "week").alias("week"))
        .agg(F.array(*weekdays).alias("views"))
        .join(span, "project")
    )
    week_before = F.lag("views").over(Window.partitionBy("project", "category").orderBy("week"))
    days = (
        _every_week(weekly)
        .withColumn("two_weeks", F.concat(F.coalesce(week_before, _no_views()), "views"))
        .withColumn("at", F.explode(F.sequence(F.lit(7), F.lit(13))))
        .withColumn("day", F.date_add("week", F.col("at") - 7))
        .where(F.col("day").between(F.col("first"), F.col("last")))
    )

    def views(days_before: int) -> Column:
        return F.col("two_weeks")[F.col("at") - days_before]

    last_seven = sum((views(n).cast("double") for n in range(6, -1, -1)), F.lit(0.0))
    return days.select(
        "project",
        "category",
        iso_day(F.col("day")).alias("date"),
        views(0).alias("views"),
        F.when(F.col("day") > F.col("first"), views(1)).alias("prev_views"),
        (last_seven / F.least(F.lit(7), F.date_diff("day", "first") + 1)).alias("avg_7d"),
    )


def category_share_daily(enriched: DataFrame) -> DataFrame:
    """Each category's share of its project's listed views per day."""
    rows = dated(enriched)
    day_total = rows.groupBy("project", "day").agg(F.sum("views").alias("day_total"))
    per_cat = _category_rows(enriched).groupBy("project", "day", "category").agg(F.sum("views").alias("views"))
    return per_cat.join(day_total, ["project", "day"]).select(
        "project",
        iso_day(F.col("day")).alias("date"),
        "category",
        "views",
        F.when(F.col("day_total") != 0, F.col("views") / F.col("day_total")).alias("share"),
    )


def emerging_categories(
    enriched: DataFrame, week_start: str = "2024-12-25", week_end: str = "2024-12-31", k: int = 20
) -> DataFrame:
    """Categories whose views in a week grew most against the average of the 4 weeks before."""
    ws, we = F.lit(week_start).cast("date"), F.lit(week_end).cast("date")
    prior_start = F.date_sub(ws, 28)
    rows = _category_rows(enriched).where(F.col("day").between(prior_start, we))
    totals = rows.groupBy("project", "category").agg(
        F.sum(F.when(F.col("day") >= ws, F.col("views"))).alias("recent"),
        F.sum(F.when(F.col("day") < ws, F.col("views"))).alias("prior"),
    )
    scored = (
        totals.where(F.col("recent") > 0)
        .withColumn("prior_avg", F.coalesce(F.col("prior"), F.lit(0)).cast("double") / 4.0)
        .withColumn("growth", F.when(F.col("prior_avg") != 0, F.col("recent") / F.col("prior_avg")))
    )
    ranked = top_k(
        scored,
        ["project"],
        [F.col("growth").desc_nulls_first(), F.desc("recent"), F.asc("category")],
        k,
        rank_type="int",
    )
    return ranked.select("project", "rank", "category", "recent", "prior_avg", "growth")


def year_over_year_categories(fact: DataFrame, enriched: DataFrame) -> DataFrame:
    """Category views per month against the same month a year earlier."""
    monthly = (
        _category_rows(enriched)
        .withColumn("m", F.trunc("day", "month"))
        .groupBy("project", "category", "m")
        .agg(F.sum("views").alias("views"))
    )
    project_months = dated(fact).select("project", F.trunc("day", "month").alias("pm")).distinct()
    prev = monthly.select(
        "project", "category", F.add_months("m", 12).alias("m"), F.col("views").alias("prev_views")
    )
    cur = monthly.where(F.col("views") > 0)
    joined = (
        cur.join(prev, ["project", "category", "m"], "left")
        .join(
            project_months.withColumn("m", F.add_months("pm", 12)).withColumn("had_rows", F.lit(True)),
            ["project", "m"],
            "left",
        )
    )
    prev_views = F.when(F.col("had_rows"), F.coalesce(F.col("prev_views"), F.lit(0))).cast("bigint")
    return joined.select(
        "project",
        "category",
        F.date_format("m", "yyyy-MM").alias("month"),
        "views",
        prev_views.alias("prev_year_views"),
    ).withColumn(
        "yoy",
        F.when(
            F.col("prev_year_views").isNotNull() & (F.col("prev_year_views") != 0),
            F.col("views") / F.col("prev_year_views") - 1,
        ),
    )


def category_trend_by_week(fact: DataFrame, enriched: DataFrame) -> DataFrame:
    """Views per category and ISO week (Monday start) with the change from the week before.

    A category has a row for every week of its project's listed span, 0 where
    nothing was listed.  The span comes from the fact, which needs no categories.
    """
    span = (
        dated(fact)
        .groupBy("project")
        .agg(F.trunc(F.min("day"), "week").alias("first"), F.trunc(F.max("day"), "week").alias("last"))
    )
    weekly = (
        _category_rows(enriched)
        .groupBy("project", "category", F.trunc("day", "week").alias("week"))
        .agg(F.sum("views").alias("views"))
    )
    weeks = F.sequence("first", "last", F.expr("INTERVAL 7 DAYS"))
    every = (
        weekly.select("project", "category")
        .distinct()
        .join(span, "project")
        .select("project", "category", F.explode(weeks).alias("week"))
    )
    filled = every.join(weekly, ["project", "category", "week"], "left").withColumn("views", F.coalesce("views", F.lit(0)))
    before = F.lag("views").over(Window.partitionBy("project", "category").orderBy("week"))
    return filled.withColumn("prev_views", before).select(
        "project",
        "category",
        iso_day(F.col("week")).alias("week_start"),
        "views",
        "prev_views",
        (F.col("views") - F.col("prev_views")).alias("change"),
        F.try_divide(F.col("views") - F.col("prev_views"), F.col("prev_views")).cast("double").alias("change_ratio"),
    )


def category_change_drivers(fact: DataFrame, enriched: DataFrame, k: int = 5) -> DataFrame:
    """The k articles that moved each category most from one calendar month to the next.

    Only months are compared in which, as in the month before, the project has
    listed articles.  Each month's views are also handed to the next month as
    its previous views, so one aggregate replaces a join of the months.
    """
    listed = dated(fact).where(F.col("article").isNotNull())
    months = listed.select("project", F.trunc("day", "month").alias("month")).distinct()
    after = months.select("project", F.add_months("month", 1).alias("month"))
    rows = _category_rows(enriched).where(F.col("article").isNotNull())
    monthly = rows.groupBy("project", "category", "article", F.trunc("day", "month").alias("month")).agg(
        F.coalesce(F.sum("views"), F.lit(0)).alias("v")
    )
    own, none = F.col("v"), F.lit(0).cast("bigint")
    sides = F.array(
        F.struct(F.col("month"), own.alias("views"), none.alias("prev_views")),
        F.struct(F.add_months("month", 1).alias("month"), none.alias("views"), own.alias("prev_views")),
    )
    changes = (
        monthly.select("project", "category", "article", F.inline(sides))
        .join(months.join(after, ["project", "month"]), ["project", "month"])
        .groupBy("project", "category", "month", "article")
        .agg(F.sum("views").alias("views"), F.sum("prev_views").alias("prev_views"))
        .withColumn("change", F.col("views") - F.col("prev_views"))
        .where(F.col("change") != 0)
    )
    group = ["project", "category", "month"]
    totalled = changes.withColumn("category_change", F.sum("change").over(Window.partitionBy(*group)))
    ranked = top_k(totalled, group, [F.abs("change").desc(), F.asc("article")], k, rank_type="int")
    return ranked.select(
        "project", "category", F.date_format("month", "yyyy-MM").alias("month"),
        "rank", "article", "views", "prev_views", "change", "category_change",
    )


def run_trending_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return trending_categories(inputs.fact(spark, data_dir), inputs.categories(spark, data_dir))


def run_top_articles_period(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_articles_period(inputs.fact(spark, data_dir))


def run_weekly_top_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    return weekly_top_articles(inputs.fact(spark, data_dir))


def _enriched(spark: SparkSession, data_dir: str) -> DataFrame:
    return enrich(inputs.fact(spark, data_dir), inputs.categories(spark, data_dir))


def run_enrich_views(spark: SparkSession, data_dir: str) -> DataFrame:
    return _enriched(spark, data_dir)


def run_monthly_top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_top_categories(_enriched(spark, data_dir))


def run_category_daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_daily_trend(_enriched(spark, data_dir))


def run_category_share_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_share_daily(_enriched(spark, data_dir))


def run_emerging_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return emerging_categories(_enriched(spark, data_dir))


def run_year_over_year_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_over_year_categories(inputs.fact(spark, data_dir), _enriched(spark, data_dir))


def run_category_trend_by_week(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_trend_by_week(inputs.fact(spark, data_dir), _enriched(spark, data_dir))


def run_category_change_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_change_drivers(inputs.fact(spark, data_dir), _enriched(spark, data_dir))
