"""Weekly and monthly category changes, and lists filled in from hits, on small made-up inputs."""

from datetime import datetime

from pyspark.sql import functions as F

from viewtide.plans import history, trends

FACT = "project string, date string, article string, views long, rank long"


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _frames(spark, listed):
    """The fact, and its rows with the categories given as last value."""
    fact = spark.createDataFrame([r[:5] for r in listed], FACT)
    return fact, spark.createDataFrame(listed, FACT + ", categories array<string>")


def test_weeks_without_rows_count_as_zero(spark):
    fact, enriched = _frames(spark, [
        ("p", "2024-01-07", "A", 4, 1, ["x"]),  # a Sunday, in the week of 1 January
        ("p", "2024-1-8", "A", 6, 1, ["x", "y"]),
        ("p", "2024-01-09", "A", None, 1, ["x"]),
        ("p", "2024-01-22", "B", 9, 1, None),
        ("p", "2024-13-01", "A", 99, 1, ["x"]),
    ])
    assert _rows(trends.category_trend_by_week(fact, enriched)) == _rows(spark.createDataFrame([
        ("p", "x", "2024-01-01", 4, None, None, None),
        ("p", "x", "2024-01-08", 6, 4, 2, 0.5),
        ("p", "x", "2024-01-15", 0, 6, -6, -1.0),
        ("p", "x", "2024-01-22", 0, 0, 0, None),
        ("p", "y", "2024-01-01", 0, None, None, None),
        ("p", "y", "2024-01-08", 6, 0, 6, None),
        ("p", "y", "2024-01-15", 0, 6, -6, -1.0),
        ("p", "y", "2024-01-22", 0, 0, 0, None),
    ], "a string, b string, c string, d long, e long, f long, g double"))


def test_articles_behind_a_change(spark):
    fact, enriched = _frames(spark, [
        ("p", "2024-01-05", "A", 10, 1, ["x"]),
        ("p", "2024-01-06", "gone", 7, 2, ["x"]),
        ("p", "2024-01-06", "same", 3, 3, ["x"]),
        ("p", "2024-02-05", "A", 12, 1, ["x"]),
        ("p", "2024-02-05", "new", 7, 2, ["x"]),
        ("p", "2024-02-06", "same", 3, 3, ["x"]),
        ("p", "2024-04-01", "A", 50, 1, ["x"]),  # March has no rows: April is compared with nothing
        ("p", "2024-05-01", "other", 1, 1, None),  # no category, but May can be compared with April
    ])
    found = trends.category_change_drivers(fact, enriched)
    assert _rows(found) == [
        ("p", "x", "2024-02", 1, "gone", 0, 7, -7, 2),
        ("p", "x", "2024-02", 2, "new", 7, 0, 7, 2),
        ("p", "x", "2024-02", 3, "A", 12, 10, 2, 2),
        ("p", "x", "2024-05", 1, "A", 0, 50, -50, -50),
    ]
    assert trends.category_change_drivers(fact, enriched, k=1).count() == 2


def test_listed_days_meet_the_intervals_of_a_title_once(spark):
    # Made-up lists and intervals: a row that stands twice, a day before all intervals, a category with two intervals.
    fact = spark.createDataFrame(
        [("p", d, "A", v, 1) for d, v in (("2024-01-01", 1), ("2024-1-5", 10), ("2024-01-05", 10), ("2024-01-20", 100), ("2024-01-30", None))],
        "project string, date string, article string, views long, rank long",
    )
    spans = [("X", "2024-01-03", "2024-01-10"), ("Y", "2024-01-03", None), ("X", "2024-01-25", None), ("Z", "2024-01-10", "2024-01-25")]
    held = spark.createDataFrame([("p", "A", *s) for s in spans], "project string, title string, category string, valid_from string, valid_to string")
    held = held.withColumn("valid_from", F.col("valid_from").cast("timestamp")).withColumn("valid_to", F.col("valid_to").cast("timestamp"))
    found = history.views_asof_categories(fact, held)
    assert {tuple(r) for r in found.select("date", "category", "views", "n_articles").collect()} == {
        ("2024-01-01", "X", 1, 1), ("2024-01-01", "Y", 1, 1), ("2024-01-05", "X", 20, 1), ("2024-01-05", "Y", 20, 1),
        ("2024-01-20", "Y", 100, 1), ("2024-01-20", "Z", 100, 1), ("2024-01-30", "X", None, 1), ("2024-01-30", "Y", None, 1),
    }
    assert "Window" not in found._jdf.queryExecution().optimizedPlan().toString()
