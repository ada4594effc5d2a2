"""Reports on the shape and history of the published daily top lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.functions.dates import iso_day, readable_date
from viewtide.operators.categories import distinct_memberships
from viewtide.operators.facts import dated, per_article_day
from viewtide.plans import inputs
from viewtide.session import run_dir


def daily_list_stats(fact: DataFrame) -> DataFrame:
    """Length, total, lower median and concentration of each stored day's list."""
    stats = fact.groupBy("project", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum("views").alias("total_views"),
        F.expr("percentile_disc(0.5) WITHIN GROUP (ORDER BY views)").alias("median_views"),
        F.max("views").alias("top_views"),
        F.sum(F.when(F.col("rank") <= 10, F.col("views")).otherwise(F.lit(0))).alias("top10_views"),
    )
    ok = F.col("total_views").isNotNull() & (F.col("total_views") != 0)
    return stats.select(
        "project",
        "date",
        "n_rows",
        "total_views",
        F.col("median_views").cast("bigint").alias("median_views"),
        F.when(ok, F.col("top_views") / F.col("total_views")).alias("top1_share"),
        F.when(ok, F.col("top10_views") / F.col("total_views")).alias("top10_share"),
    )


def _listed(fact: DataFrame) -> DataFrame:
    return dated(fact).where(F.col("article").isNotNull())


def daily_list_turnover(fact: DataFrame) -> DataFrame:
    """Entries, exits and Jaccard overlap between consecutive listed calendar days.

    Today's articles are full-outer-joined with yesterday's articles shifted
    one day forward, so no article set is ever collected in one place.
    """
    today = _listed(fact).select("project", "day", "article").distinct().withColumn("t", F.lit(True))
    yesterday = today.select(
        "project", F.date_add("day", 1).alias("day"), "article", F.lit(True).alias("y")
    )
    both = today.join(yesterday.drop("t"), ["project", "day", "article"], "full")
    t, y = F.coalesce(F.col("t"), F.lit(False)), F.coalesce(F.col("y"), F.lit(False))
    agg = both.groupBy("project", "day").agg(
        F.count_if(t).alias("n_today"),
        F.count_if(y).alias("n_yesterday"),
        F.count_if(t & ~y).alias("entered"),
        F.count_if(y & ~t).alias("left"),
        F.count_if(t & y).alias("kept"),
        F.count(F.lit(1)).alias("either"),
    )
    return agg.where((F.col("n_today") > 0) & (F.col("n_yesterday") > 0)).select(
        "project",
        iso_day(F.col("day")).alias("date"),
        "n_today",
        "entered",
        "left",
        (F.col("kept") / F.col("either")).alias("jaccard"),
    )


def rank_movers(fact: DataFrame) -> DataFrame:
    """Rank change of every listed article against the calendar day before."""
    ranks = (
        _listed(fact)
        .where(F.col("rank").isNotNull())
        .groupBy("project", "day", "article")
        .agg(F.min("rank").alias("rank"))
    )
    prev = ranks.select(
        "project", F.date_add("day", 1).alias("day"), "article", F.col("rank").alias("prev_rank")
    )
    joined = ranks.join(prev, ["project", "day", "article"], "left")
    change = F.col("prev_rank") - F.col("rank")
    status = (
        F.when(F.col("prev_rank").isNull(), "new")
        .when(change > 0, "up")
        .when(change < 0, "down")
        .otherwise("same")
    )
    return joined.select(
        "project",
        iso_day(F.col("day")).alias("date"),
        "article",
        "rank",
        "prev_rank",
        change.alias("change"),
        status.alias("status"),
    )


def article_streaks(fact: DataFrame) -> DataFrame:
    """Maximal runs of consecutive listed days per article (gaps and islands)."""
    days = _listed(fact).groupBy("project", "article", "day").agg(
        F.sum("views").alias("views"), F.min("rank").alias("best_rank")
    )
    w = Window.partitionBy("project", "article").orderBy("day")
    islands = days.withColumn("run", F.date_sub("day", F.row_number().over(w)))
    runs = islands.groupBy("project", "article", "run").agg(
        F.min("day").alias("start"),
        F.max("day").alias("end"),
        F.count(F.lit(1)).cast("int").alias("days"),
        F.sum("views").alias("total_views"),
        F.min("best_rank").alias("best_rank"),
    )
    return runs.select(
        "project",
        "article",
        iso_day(F.col("start")).alias("start_date"),
        iso_day(F.col("end")).alias("end_date"),
        "days",
        "total_views",
        "best_rank",
    )


def new_entries(fact: DataFrame) -> DataFrame:
    """First listed day of every article, with its rank and views that day."""
    per_day = _listed(fact).groupBy("project", "article", "day").agg(
        F.min("rank").alias("r"), F.max("views").alias("v")
    )
    first = per_day.groupBy("project", "article").agg(F.min(F.struct("day", "r", "v")).alias("f"))
    return first.select(
        "project",
        "article",
        iso_day(F.col("f.day")).alias("first_date"),
        F.col("f.r").alias("first_rank"),
        F.col("f.v").alias("first_views"),
    )


def article_lifetime(fact: DataFrame) -> DataFrame:
    """Whole-history summary per article; unreadable dates count for totals only."""
    rows = fact.where(F.col("article").isNotNull()).withColumn("day", readable_date(F.col("date")))
    agg = rows.groupBy("project", "article").agg(
        F.min("day").alias("first"),
        F.max("day").alias("last"),
        F.count_distinct("day").alias("days_listed"),
        F.sum("views").alias("total_views"),
        F.max("views").alias("peak_views"),
        F.min("rank").alias("best_rank"),
    )
    return agg.select(
        "project",
        "article",
        iso_day(F.col("first")).alias("first_date"),
        iso_day(F.col("last")).alias("last_date"),
        "days_listed",
        "total_views",
        "peak_views",
        "best_rank",
    )


def top_list_integrity(fact: DataFrame) -> DataFrame:
    """Per stored day: contiguous ranks, views not rising with rank, no repeats, no gaps."""
    w = Window.partitionBy("project", "date").orderBy("rank").rangeBetween(Window.unboundedPreceding, -1)
    with_prior = fact.withColumn(
        "min_views_above",
        F.min(F.when(F.col("rank").isNotNull(), F.col("views"))).over(w),
    )
    violation = F.col("views").isNotNull() & F.col("rank").isNotNull() & (F.col("min_views_above") < F.col("views"))
    agg = with_prior.groupBy("project", "date").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("views").isNull()).alias("missing_views"),
        F.count_distinct("article").alias("distinct_articles"),
        F.count_if(F.col("article").isNull()).alias("null_articles"),
        F.count("rank").alias("ranks"),
        F.count_distinct("rank").alias("distinct_ranks"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.count_if(violation).alias("violations"),
    )
    rank_ok = (
        (F.col("ranks") == F.col("n_rows"))
        & (F.col("distinct_ranks") == F.col("n_rows"))
        & (F.col("min_rank") == 1)
        & (F.col("max_rank") == F.col("n_rows"))
    )
    out = agg.select(
        "project",
        "date",
        "n_rows",
        "missing_views",
        (F.col("n_rows") - F.col("distinct_articles") - F.col("null_articles")).alias("repeated_articles"),
        F.coalesce(rank_ok, F.lit(False)).alias("rank_ok"),
        (F.col("violations") == 0).alias("order_ok"),
    )
    return out.withColumn(
        "valid",
        F.col("rank_ok") & F.col("order_ok") & (F.col("missing_views") == 0) & (F.col("repeated_articles") == 0),
    )


def duplicate_fact_rows(fact: DataFrame) -> DataFrame:
    """Article-days listed more than once, with the values they disagree on."""
    agg = (
        fact.where(F.col("article").isNotNull())
        .groupBy("project", "date", "article")
        .agg(
            F.count(F.lit(1)).alias("copies"),
            F.count_distinct("views").alias("distinct_views"),
            F.min("rank").alias("min_rank"),
            F.max("rank").alias("max_rank"),
        )
    )
    return agg.where(F.col("copies") >= 2).withColumn("conflicting", F.col("distinct_views") > 1)


def cross_project_titles(fact: DataFrame) -> DataFrame:
    """Titles listed on the same day by two or more projects."""
    agg = (
        _listed(fact)
        .groupBy("day", "article")
        .agg(
            F.count_distinct("project").alias("n_projects"),
            F.array_sort(F.collect_set("project")).alias("projects"),
            F.sum("views").alias("total_views"),
            F.min("rank").alias("best_rank"),
        )
    )
    return agg.where(F.col("n_projects") >= 2).select(
        iso_day(F.col("day")).alias("date"), "article", "n_projects", "projects", "total_views", "best_rank"
    )


def views_rollup(fact: DataFrame) -> DataFrame:
    """Totals by project, year, month and day with every rollup level and a grand total."""
    rows = dated(fact).select(
        "project",
        F.year("day").alias("year"),
        F.month("day").alias("month"),
        F.dayofmonth("day").alias("day"),
        "article",
        "views",
    )
    agg = rows.rollup("project", "year", "month", "day").agg(
        F.sum("views").alias("views"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("article").alias("articles"),
        (4 - F.grouping("project") - F.grouping("year") - F.grouping("month") - F.grouping("day")).alias("level"),
    )
    return agg.select("project", "year", "month", "day", F.col("level").cast("int"), "views", "rows", "articles")


def coverage_report(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Missing days inside each project's listed span, and listed articles without categories."""
    days = dated(fact).select("project", "day").distinct()
    span = days.groupBy("project").agg(F.min("day").alias("first"), F.max("day").alias("last"))
    spine = span.select("project", F.explode(F.sequence("first", "last")).alias("day"))
    missing = spine.join(days, ["project", "day"], "left_anti").select(
        "project",
        F.lit("missing_day").alias("issue"),
        iso_day(F.col("day")).alias("item"),
        F.lit(None).cast("bigint").alias("views"),
    )
    titled = categories.select("project", F.col("title").alias("article")).distinct()
    uncategorised = (
        fact.where(F.col("article").isNotNull())
        .join(titled, ["project", "article"], "left_anti")
        .groupBy("project", "article")
        .agg(F.sum("views").alias("views"))
        .select("project", F.lit("uncategorised").alias("issue"), F.col("article").alias("item"), "views")
    )
    return missing.unionByName(uncategorised)


def category_sizes(fact: DataFrame, categories: DataFrame) -> DataFrame:
    """Titles per category, how many were ever listed, and their listed views."""
    per_title = fact.where(F.col("article").isNotNull()).groupBy("project", "article").agg(
        F.sum("views").alias("tv")
    ).withColumnRenamed("article", "title").withColumn("listed", F.lit(True))
    members = distinct_memberships(categories)
    joined = members.join(per_title, ["project", "title"], "left")
    return joined.groupBy("project", "category").agg(
        F.count_distinct("title").alias("n_titles"),
        F.count_distinct(F.when(F.col("listed"), F.col("title"))).alias("n_listed"),
        F.coalesce(F.sum("tv"), F.lit(0)).cast("bigint").alias("total_views"),
    )


def category_memberships(categories: DataFrame) -> DataFrame:
    """One row per category position of every category row, nulls and repeats kept."""
    return categories.select("project", "title", F.posexplode("categories").alias("pos", "category")).select(
        "project", "title", F.col("pos").cast("int"), "category"
    )


def category_cooccurrence(fact: DataFrame, categories: DataFrame, min_shared: int = 2) -> DataFrame:
    """Category pairs sharing at least `min_shared` titles, weighted by those titles' views.

    Pairs come from each title's own category set (at most a few hundred
    names per document); the per-pair totals are partially aggregated.
    """
    members = distinct_memberships(categories)
    views = fact.where(F.col("article").isNotNull()).groupBy("project", "article").agg(
        F.sum("views").alias("tv")
    ).withColumnRenamed("article", "title")
    a = members.select("project", "title", F.col("category").alias("category_a"))
    b = members.select("project", "title", F.col("category").alias("category_b"))
    pairs = a.join(b, ["project", "title"]).where(F.col("category_a") < F.col("category_b"))
    agg = (
        pairs.join(views, ["project", "title"], "left")
        .groupBy("project", "category_a", "category_b")
        .agg(F.count(F.lit(1)).alias("shared_articles"), F.coalesce(F.sum("tv"), F.lit(0)).cast("bigint").alias("shared_views"))
    )
    return agg.where(F.col("shared_articles") >= min_shared)


def spike_detection(fact: DataFrame, days: int = 28, min_baseline: int = 7, sigmas: float = 3.0) -> DataFrame:
    """Article-days far above the article's own listed views of the previous 28 days."""
    v = per_article_day(fact).withColumn("dn", F.datediff("day", F.lit("1970-01-01").cast("date")))
    w = Window.partitionBy("project", "article").orderBy("dn").rangeBetween(-days, -1)
    stats = v.select(
        "*",
        F.avg("v").over(w).alias("baseline_mean"),
        F.stddev_pop("v").over(w).alias("baseline_std"),
        F.count("v").over(w).alias("n_baseline"),
    )
    flagged = stats.where(
        (F.col("n_baseline") >= min_baseline)
        & (F.col("v") > F.col("baseline_mean") + sigmas * F.col("baseline_std"))
        & (F.col("v") >= 2 * F.col("baseline_mean"))
    )
    return flagged.select(
        "project",
        "article",
        iso_day(F.col("day")).alias("date"),
        F.col("v").alias("views"),
        "baseline_mean",
        "baseline_std",
        F.col("n_baseline").cast("int"),
        F.try_divide("v", "baseline_mean").alias("ratio"),
    )


def views_trend_regression(fact: DataFrame, min_days: int = 14, origin: str = "2022-01-01") -> DataFrame:
    """Least-squares slope of daily views against day number per article."""
    v = per_article_day(fact).withColumn(
        "x", F.datediff("day", F.lit(origin).cast("date")).cast("double")
    ).withColumn("y", F.col("v").cast("double"))
    agg = v.groupBy("project", "article").agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope("y", "x").alias("slope"),
        F.regr_intercept("y", "x").alias("intercept"),
        F.covar_pop("x", "y").alias("vxy"),
        F.var_pop("y").alias("vy"),
    )
    return agg.where(F.col("n") >= min_days).select(
        "project",
        "article",
        "n",
        "slope",
        "intercept",
        # corr() would divide by zero for an article whose views never change.
        F.when(F.col("vy") > 0, F.col("slope") * F.col("vxy") / F.col("vy")).alias("r2"),
    )


def approx_view_quantiles(fact: DataFrame, min_rows: int = 30, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50/p90/p99 of listed views for articles with at least `min_rows` rows.

    `percentile_approx` keeps a bounded sketch per group and merges partial
    sketches, so a hot article costs no more than a cold one.
    """
    rows = fact.where(F.col("article").isNotNull() & F.col("views").isNotNull())
    agg = rows.groupBy("project", "article").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("views", [0.5, 0.9, 0.99], accuracy).alias("q"),
    )
    return agg.where(F.col("n") >= min_rows).select(
        "project", "article", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")
    )


def run_daily_list_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_list_stats(inputs.fact(spark, data_dir))


def run_daily_list_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_list_turnover(inputs.fact(spark, data_dir))


def run_rank_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    return rank_movers(inputs.fact(spark, data_dir))


def run_article_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_streaks(inputs.fact(spark, data_dir))


def run_new_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    return new_entries(inputs.fact(spark, data_dir))


def run_article_lifetime(spark: SparkSession, data_dir: str) -> DataFrame:
    return article_lifetime(inputs.fact(spark, data_dir))


def run_top_list_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every stored day; invalid days also go to a quality table."""
    report = top_list_integrity(inputs.fact(spark, data_dir))
    report.where(~F.col("valid")).write.mode("overwrite").parquet(run_dir(spark, "quality_top_lists"))
    return report


def run_duplicate_fact_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_fact_rows(inputs.fact(spark, data_dir))


def run_cross_project_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    return cross_project_titles(inputs.fact(spark, data_dir))


def run_views_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return views_rollup(inputs.fact(spark, data_dir))


def run_coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return coverage_report(inputs.fact(spark, data_dir), inputs.categories(spark, data_dir))


def run_category_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_sizes(inputs.fact(spark, data_dir), inputs.categories(spark, data_dir))


def run_category_memberships(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_memberships(inputs.categories(spark, data_dir))


def run_category_cooccurrence(spark: SparkSession, data_dir: str) -> DataFrame:
    return category_cooccurrence(inputs.fact(spark, data_dir), inputs.categories(spark, data_dir))


def run_spike_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    return spike_detection(inputs.fact(spark, data_dir))


def run_views_trend_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    return views_trend_regression(inputs.fact(spark, data_dir))


def run_approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_view_quantiles(inputs.fact(spark, data_dir))
