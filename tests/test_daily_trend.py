"""Daily trend of categories against a day-by-day version."""

import datetime as dt
import random

from viewtide.plans import trends

ENRICHED = "project string, date string, article string, views bigint, rank bigint, categories array<string>"


def _day_by_day(rows):
    """The same trend from a plain loop over the days."""
    dated = [(p, dt.date(*map(int, d.split("-"))), v, cats or []) for p, d, _, v, _, cats in rows if p and d and d[0] == "2"]
    out = []
    for project in {r[0] for r in dated}:
        own = [r for r in dated if r[0] == project]
        first, last = min(r[1] for r in own), max(r[1] for r in own)
        span = [first + dt.timedelta(n) for n in range((last - first).days + 1)]
        for category in {c for r in own for c in r[3]}:
            views = [sum(r[2] or 0 for r in own if r[1] == day and category in r[3]) for day in span]
            for n, day in enumerate(span):
                week = views[max(0, n - 6) : n + 1]
                out.append((project, category, str(day), views[n], views[n - 1] if n else None, sum(week) / len(week)))
    return sorted(out, key=repr)


def test_trend_equals_the_day_by_day_version(spark):
    # Made-up lists: gaps of days and weeks, repeated rows, null views, projects, articles and categories, odd dates.
    draw = random.Random(5)
    rows = [("q", "2024-02-29", "A", 3, 1, ["X"]), ("r", "2024-3-3", "B", 3, 1, None), (None, "2024-01-01", "A", 3, 1, ["X"])]
    rows += [("p", "soon", "A", 3, 1, ["X"]), ("p", None, "A", 3, 1, ["X"]), ("p", "2023-12-28", None, 9, 1, None), ("p", "2024-04-02", "B", 9, 1, [])]
    for _ in range(60):
        day = dt.date(2024, 1, 1) + dt.timedelta(draw.choice([0, 2, 3, 6, 7, 8, 13, 14, 40, 41, 75]))
        cats = draw.sample(["X", "Y", "Z"], draw.randint(0, 2))
        rows.append((draw.choice("ps"), f"{day.year}-{day.month}-{day.day}", "C", draw.choice([None, 1, 10, 2**40]), 1, cats))
    got = trends.category_daily_trend(spark.createDataFrame([*rows, *rows[:20]], ENRICHED))
    assert sorted(map(tuple, got.collect()), key=repr) == _day_by_day([*rows, *rows[:20]])


def test_days_of_a_week_are_held_in_one_row(spark):
    enriched = spark.createDataFrame([("p", "2024-01-01", "A", 3, 1, ["X"])], ENRICHED)
    plan = trends.category_daily_trend(enriched)._jdf.queryExecution().executedPlan().toString()
    held = [line for line in plan.splitlines() if "category#" in line and ("Exchange hash" in line or "Sort [" in line)]
    assert held and not any("day#" in line for line in held)
