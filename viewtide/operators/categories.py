"""Reduce category lookup documents to (title, categories) rows.

A document answers one title lookup: `{"query": {"normalized": [{"from",
"to"}], "pages": {"<id>": {"title", "categories": [{"ns", "title"}]}}}}`.

Three rule sets are offered:

* strict: the first page in document order, the title taken from
  `normalized[0].from`; a document without it is rejected.
* recovered: strict, except that a document without a normalised title takes
  its title from the object key instead of being rejected.
* lenient: every page gives a row, an unknown title becomes `UNKNOWN_TITLE`.

Pages are parsed as raw JSON text first so that document order is kept and
an absent `categories` (an empty list) differs from an explicit null (a
rejected document).  Everything stays in built-in expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from viewtide.functions.documents import has_member, is_json_object, parses_as_json
from viewtide.functions.keys import title_of_key
from viewtide.schemas import CATEGORY_DOCUMENT
from viewtide.sources.raw_store import latest_of_kind

UNKNOWN_TITLE = "UNKNOWN_TITLE"
REJECT_REASONS = ("unreadable", "malformed", "no_pages", "no_title", "bad_categories")


def _page_categories_ok(page: Column) -> Column:
    """A page's `categories` is absent, or an array of objects that all hold `title`."""
    cats = F.from_json(F.get_json_object(page, "$.categories"), "array<string>")
    all_titled = F.forall(cats, lambda c: F.coalesce(has_member(c, "title"), F.lit(False)))
    return F.when(~has_member(page, "categories"), F.lit(True)).otherwise(
        F.coalesce(all_titled, F.lit(False))
    )


def _page_category_titles(page: Column) -> Column:
    """Category titles of a page in document order; [] when `categories` is absent."""
    cats = F.from_json(F.get_json_object(page, "$.categories"), "array<string>")
    return F.coalesce(
        F.transform(cats, lambda c: F.get_json_object(c, "$.title")),
        F.array().cast("array<string>"),
    )


def _parsed(documents: DataFrame) -> DataFrame:
    doc = F.from_json(F.col("body"), CATEGORY_DOCUMENT)
    return documents.withColumn("_doc", doc).withColumn(
        "_valid", parses_as_json(F.col("body"))
    ).withColumn(
        "_from",
        F.get_json_object(F.try_element_at(F.col("_doc.query.normalized"), F.lit(1)), "$.from"),
    )


def classify_strict(documents: DataFrame, recover_titles: bool = False) -> DataFrame:
    """Add `title`, `categories`, `reject_reason` (null when accepted) and `title_from_key`.

    Input columns: project, key, body.
    """
    d = _parsed(documents)
    page = F.try_element_at(F.map_values(F.col("_doc.query.pages")), F.lit(1))
    d = d.withColumn("_page", page)
    key_title = title_of_key(F.col("key"))
    title = F.col("_from")
    if recover_titles:
        title = F.coalesce(F.col("_from"), key_title)
    reason = (
        F.when(F.col("body").isNull(), F.lit("unreadable"))
        .when(~F.col("_valid"), F.lit("malformed"))
        .when(F.col("_page").isNull() | ~is_json_object(F.col("_page")), F.lit("no_pages"))
        .when(title.isNull(), F.lit("no_title"))
        .when(~_page_categories_ok(F.col("_page")), F.lit("bad_categories"))
    )
    return d.select(
        *[c for c in documents.columns],
        title.alias("title"),
        F.when(reason.isNull(), _page_category_titles(F.col("_page"))).alias("categories"),
        reason.alias("reject_reason"),
        (F.col("_from").isNull() & F.lit(recover_titles)).alias("title_from_key"),
    )


def strict_rows(classified: DataFrame) -> DataFrame:
    return classified.where(F.col("reject_reason").isNull()).select("project", "title", "categories")


def category_table(raw: DataFrame, recover_titles: bool = False) -> DataFrame:
    """The strict (or recovered) category table from the raw store's latest copies."""
    docs = latest_of_kind(raw, "categories").select("project", "key", "body")
    return strict_rows(classify_strict(docs, recover_titles))


def classify_lenient(documents: DataFrame) -> DataFrame:
    """Lenient rules: one row per page, rejected documents kept once with a reason.

    Output: project, key, article_title, article_categories, reject_reason.
    """
    d = _parsed(documents)
    pages = F.map_values(F.col("_doc.query.pages"))
    reason = (
        F.when(F.col("body").isNull(), F.lit("unreadable"))
        .when(~F.col("_valid"), F.lit("malformed"))
        .when(
            F.col("_doc.query.pages").isNull()
            | (F.size(pages) == 0)
            | F.exists(pages, lambda p: p.isNull()),
            F.lit("no_pages"),
        )
        .when(~F.forall(pages, _page_categories_ok), F.lit("bad_categories"))
    )
    d = d.withColumn("reject_reason", reason)
    title = F.coalesce(F.col("_from"), F.lit(UNKNOWN_TITLE))
    accepted = d.where(F.col("reject_reason").isNull()).select(
        "project", "key", title.alias("article_title"), F.explode(pages).alias("_page")
    ).select(
        "project",
        "key",
        "article_title",
        _page_category_titles(F.col("_page")).alias("article_categories"),
        F.lit(None).cast("string").alias("reject_reason"),
    )
    rejected = d.where(F.col("reject_reason").isNotNull()).select(
        "project",
        "key",
        F.lit(None).cast("string").alias("article_title"),
        F.lit(None).cast("array<string>").alias("article_categories"),
        "reject_reason",
    )
    return accepted.unionByName(rejected)


def memberships(table: DataFrame) -> DataFrame:
    """Long form: (project, title, category) with nulls dropped and duplicates kept."""
    return table.select("project", "title", F.explode("categories").alias("category")).where(
        F.col("category").isNotNull()
    )


def title_category_sets(table: DataFrame) -> DataFrame:
    """(project, title, categories): sorted union of non-null names over a title's rows.

    A title whose rows all have empty lists gets [], so "has a category row"
    stays distinguishable from "has no row".
    """
    names = F.flatten(F.collect_list("categories"))
    return table.groupBy("project", "title").agg(
        F.array_sort(F.array_distinct(F.filter(names, lambda c: c.isNotNull()))).alias("categories")
    )


def distinct_memberships(table: DataFrame) -> DataFrame:
    """(project, title, category) once each: the membership relation as a set."""
    return memberships(table).distinct()
