"""Flatten daily top-list documents into the views fact.

A document is `{"items": [{project, access, year, month, day, articles:
[{article, views, rank}]}]}`.  The fact has one row per element of
`articles` in every element of `items`; nothing is deduplicated, filtered or
re-ranked, so the fact shows exactly what the service published.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from viewtide.functions.documents import parses_as_object
from viewtide.schemas import VIEWS_DOCUMENT
from viewtide.sources.raw_store import latest_of_kind


def flatten_views(documents: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """(project, body) documents -> (project, date, article, views, rank).

    `date` joins the item's year, month and day with `-`, skipping absent
    parts; the text is kept as published.  A null, malformed or non-object
    body, and empty or absent `items` or `articles`, give no rows.
    """
    keep = list(keep or [])
    parsed = documents.select(
        "project",
        *keep,
        F.from_json(F.col("body"), VIEWS_DOCUMENT).alias("doc"),
    ).where(parses_as_object(F.col("body")))
    items = parsed.select("project", *keep, F.inline("doc.items"))
    return items.select(
        "project",
        *keep,
        F.concat_ws("-", "year", "month", "day").alias("date"),
        F.inline("articles"),
    ).select("project", "date", "article", "views", "rank", *keep)


def views_fact(raw: DataFrame) -> DataFrame:
    """The views fact from the raw store: latest copy per views key, flattened."""
    return flatten_views(latest_of_kind(raw, "views").select("project", "body"))


def first_item_titles(documents: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """Distinct non-null titles of the first item of each document: the titles to look up.

    Input: project, body and any `extra` columns kept as part of the key.
    """
    extra = list(extra or [])
    parsed = documents.select(
        "project", *extra, F.from_json(F.col("body"), VIEWS_DOCUMENT).alias("doc")
    ).where(F.col("doc").isNotNull())
    first = F.try_element_at(F.col("doc.items"), F.lit(1))
    return (
        parsed.select("project", *extra, F.explode(first["articles"]["article"]).alias("title"))
        .where(F.col("title").isNotNull())
        .distinct()
    )
