"""Reports against brute-force pandas versions over small inputs and the test tables."""

import datetime as dt

import pandas as pd
from viewtide.operators.categories import category_table
from viewtide.operators.views import views_fact
from viewtide.plans import lists, trends
from viewtide.sources.tables import read_table


def _fact(spark, rows):
    return spark.createDataFrame(rows, "project string, date string, article string, views bigint, rank bigint")


def _cats(spark, rows):
    return spark.createDataFrame(rows, "project string, title string, categories array<string>")


def test_trending_categories_small(spark):
    # Made-up lists: repeated rows count twice, unpadded dates read, bad dates are skipped.
    fact = _fact(
        spark,
        [
            ("p", "2024-01-08", "A", 10, 1),
            ("p", "2024-01-08", "A", 10, 1),
            ("p", "2024-1-9", "B", 5, 2),
            ("p", "2024-01", "B", 100, 1),
            ("p", "2024-01-15", "A", 100, 1),
            ("p", "2024-01-10", "C", None, 3),
            ("q", "2024-01-10", "A", 7, 1),
        ],
    )
    cats = _cats(
        spark,
        [
            ("p", "A", ["X", "Y", "X", None]),
            ("p", "B", ["Y"]),
            ("p", "C", ["Z"]),
            ("q", "A", ["X"]),
            ("q", "a", ["W"]),
        ],
    )
    got = sorted(tuple(r) for r in trends.trending_categories(fact, cats).collect())
    assert got == [("p", 1, "Y", 25, 2), ("p", 2, "X", 20, 1), ("p", 3, "Z", None, 1), ("q", 1, "X", 7, 1)]


def test_trending_categories_brute_force(spark, sf):
    raw = read_table(spark, sf, "raw_objects")
    fact = views_fact(raw).toPandas()
    cats = category_table(raw).toPandas()
    got = sorted(tuple(r) for r in trends.trending_categories(views_fact(raw), category_table(raw)).collect())
    names = {}
    for r in cats.itertuples():
        names.setdefault((r.project, r.title), set()).update(c for c in r.categories if c is not None)
    totals = {}
    for r in fact.itertuples():
        try:
            y, m, d = (int(x) for x in r.date.split("-"))
            day = dt.date(y, m, d)
        except (ValueError, AttributeError):
            continue
        if not (dt.date(2024, 1, 8) <= day <= dt.date(2024, 1, 14)):
            continue
        for c in names.get((r.project, r.article), ()):
            t = totals.setdefault((r.project, c), [0, set()])
            if not pd.isna(r.views):
                t[0] += int(r.views)
            t[1].add(r.article)
    want = []
    for project in {p for p, _ in totals}:
        ranked = sorted(
            ((c, v, len(a)) for (p, c), (v, a) in totals.items() if p == project), key=lambda x: (-x[1], x[0].encode())
        )
        want += [(project, i + 1, c, v, n) for i, (c, v, n) in enumerate(ranked[:10])]
    assert got == sorted(want)


def test_list_reports_small(spark):
    # Made-up lists over three days with a gap and a repeated article.
    fact = _fact(
        spark,
        [
            ("p", "2024-01-01", "A", 10, 1),
            ("p", "2024-01-01", "B", 5, 2),
            ("p", "2024-01-02", "A", 8, 2),
            ("p", "2024-01-02", "C", 9, 1),
            ("p", "2024-01-02", "C", 9, 3),
            ("p", "2024-01-04", "A", 30, 1),
        ],
    )
    streaks = sorted(tuple(r) for r in lists.article_streaks(fact).collect())
    assert streaks == [
        ("p", "A", "2024-01-01", "2024-01-02", 2, 18, 1),
        ("p", "A", "2024-01-04", "2024-01-04", 1, 30, 1),
        ("p", "B", "2024-01-01", "2024-01-01", 1, 5, 2),
        ("p", "C", "2024-01-02", "2024-01-02", 1, 18, 1),
    ]
    turnover = [tuple(r) for r in lists.daily_list_turnover(fact).collect()]
    assert turnover == [("p", "2024-01-02", 2, 1, 1, 1 / 3)]
    movers = {r.article: (r.prev_rank, r.change, r.status) for r in lists.rank_movers(fact).where("date = '2024-01-02'").collect()}
    assert movers == {"A": (1, -1, "down"), "C": (None, None, "new")}
    integrity = {r.date: (r.repeated_articles, r.rank_ok, r.order_ok, r.valid) for r in lists.top_list_integrity(fact).collect()}
    assert integrity["2024-01-01"] == (0, True, True, True)
    assert integrity["2024-01-02"] == (1, True, False, False)
    gaps = sorted(tuple(r) for r in lists.coverage_report(fact, _cats(spark, [("p", "A", [])])).collect())
    assert gaps == [("p", "missing_day", "2024-01-03", None), ("p", "uncategorised", "B", 5), ("p", "uncategorised", "C", 18)]


def test_trend_of_constant_views_has_no_r2(spark):
    # Made-up lists: one article never changes, one grows by 5 a day, one is listed too seldom.
    listed = [("flat", 15, 0), ("up", 15, 5), ("seldom", 2, 0)]
    fact = _fact(spark, [("p", f"2022-01-{d + 1:02d}", a, 500 + step * d, 1) for a, days, step in listed for d in range(days)])
    found = {r.article: (r.n, round(r.slope, 9), round(r.intercept, 6), r.r2 and round(r.r2, 9)) for r in lists.views_trend_regression(fact).collect()}
    assert found == {"flat": (15, 0.0, 500.0, None), "up": (15, 5.0, 500.0, 1.0)}
