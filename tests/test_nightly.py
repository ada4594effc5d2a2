"""The nightly run against a plain Python version, its published tables, and a second run."""

import datetime as dt
import json
import re
from collections import defaultdict

import pytest

from viewtide.plans import nightly


def _parsed(body):
    try:
        return json.loads(body) if body is not None else None
    except ValueError:
        return None


def _day(text):
    if not re.fullmatch(r"[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}", text):
        return None
    try:
        return str(dt.date(*map(int, text.split("-"))))
    except ValueError:
        return None


def _whole(value):
    return value if isinstance(value, int) and not isinstance(value, bool) else None


def _listed(body):
    """(day, article, views) of a stored top list."""
    for item in (_parsed(body) or {}).get("items") or []:
        date = "-".join(str(item[p]) for p in ("year", "month", "day") if item.get(p) is not None)
        for article in item.get("articles") or []:
            yield _day(date), article.get("article"), _whole(article.get("views"))


def _categories(body):
    """(title, categories) of an accepted category document, else None."""
    query = (_parsed(body) or {}).get("query") or {}
    page = next(iter((query.get("pages") or {}).values()), None)
    title = ((query.get("normalized") or [{}])[0] or {}).get("from")
    found = page.get("categories", []) if isinstance(page, dict) else None
    if title is None or not isinstance(found, list) or any(not isinstance(c, dict) or "title" not in c for c in found):
        return None
    return title, {c["title"] for c in found} - {None}


def _topics(rows, days):
    latest = {}
    for r in rows:
        key, copy = (r.project, r.kind, r.key), (r.fetched_at, r.body is not None, r.body or "")
        latest[key] = max(latest.get(key, copy), copy)
    carried = defaultdict(set)
    for (project, kind, _), (_, there, body) in latest.items():
        found = _categories(body) if kind == "categories" and there else None
        if found:
            carried[project, found[0]] |= found[1]
    views, articles = defaultdict(int), defaultdict(set)
    for (project, kind, _), (_, there, body) in latest.items():
        for day, article, n in _listed(body) if kind == "views" and there else ():
            for category in carried.get((project, article), ()) if (project, day) in days else ():
                views[project, day, category] += n or 0
                articles[project, day, category].add(article)
    by_day = defaultdict(list)
    for (project, day, category), n in views.items():
        by_day[project, day].append((-n, category.encode(), category, len(articles[project, day, category])))
    return sorted((*key, rank, c, -n, a) for key, found in by_day.items() for rank, (n, _, c, a) in enumerate(sorted(found)[:10], 1))


def test_topics_count_articles_without_keeping_them_in_each_task(spark):
    # Made-up lists: one row stands twice, one article has no name.
    fact = spark.createDataFrame(
        [("p", "2024-1-5", "A", 10, 1, 202401), ("p", "2024-1-5", "A", 10, 1, 202401), ("p", "2024-01-05", "B", None, 2, 202401), ("p", "2024-01-05", None, 9, 3, 202401)],
        "project string, date string, article string, views long, rank long, month int",
    )
    categories = spark.createDataFrame([("p", "A", ["X"]), ("p", "B", ["X", "Y"])], "project string, title string, categories array<string>")
    days = spark.sql("select 'p' as project, date'2024-01-05' as day")
    found = nightly.topics_of_days(days, fact, categories)
    assert [tuple(r) for r in found.orderBy("rank").collect()] == [("p", "2024-01-05", 1, "X", 20, 2), ("p", "2024-01-05", 2, "Y", 0, 1)]
    assert "distinct article" not in found._jdf.queryExecution().optimizedPlan().toString()
