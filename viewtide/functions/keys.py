"""Storage keys and request paths of the raw store and the remote services."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

VIEWS_PREFIX = "raw/views_data/"
CATEGORY_PREFIX = "raw/category_data/"


def views_key(day: Column) -> Column:
    """`raw/views_data/YYYY-MM-DD.json` for a date column."""
    return F.concat(F.lit(VIEWS_PREFIX), F.date_format(day, "yyyy-MM-dd"), F.lit(".json"))


def category_key(title: Column) -> Column:
    """`raw/category_data/<title>.json`; the title is stored unescaped."""
    return F.concat(F.lit(CATEGORY_PREFIX), title, F.lit(".json"))


def title_of_key(key: Column) -> Column:
    """Title between the category prefix and the final `.json`, or null."""
    pattern = r"(?s)^raw/category_data/(.*)\.json$"
    return F.when(key.rlike(pattern), F.regexp_extract(key, pattern, 1))


def form_encode(text: Column) -> Column:
    """Form encoding as UTF-8: space becomes `+`; letters, digits and `.-*_` stay."""
    return F.url_encode(text)
