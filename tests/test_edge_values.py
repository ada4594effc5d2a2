"""Small made-up inputs for values that the shared tables do not hold."""

import pytest
from pyspark.sql import functions as F

from viewtide.functions.documents import parses_as_json, parses_as_object
from viewtide.operators.views import flatten_views
from viewtide.plans import lists

BODIES = {
    '{"a":1}': (True, True), '\n\t {"a":1} \n': (True, True), '{"a":1} x': (False, False), '{"a":1}{"b":2}': (False, False), '{"a":1},{}': (False, False),
    '{"a":1}]': (False, False), '{"a":1},0] x': (False, False), '{"a":1,"a":2}': (True, True), '{"a":[1': (False, False), "": (False, False), "[1]": (True, False), "null": (True, False),
}


def test_one_json_value_and_nothing_more(spark):
    rows = spark.createDataFrame([(b,) for b in BODIES], "body string").select("body", parses_as_json(F.col("body")), parses_as_object(F.col("body")))
    assert {r[0]: (r[1], r[2]) for r in rows.collect()} == BODIES


def test_views_documents_with_text_around(spark):
    body = '{"items":[{"year":"2024","month":"01","day":"02","articles":[{"article":"A","views":5,"rank":1}]}]}'
    docs = spark.createDataFrame([("a", "\n" + body), ("b", body + " x"), ("c", body[:-2])], "project string, body string")
    assert [tuple(r) for r in flatten_views(docs).collect()] == [("a", "2024-01-02", "A", 5, 1)]


def test_null_ranks_do_not_break_the_order_of_a_list(spark):
    rows = [("p", "2024-01-01", "a", 9, 1), ("p", "2024-01-01", "b", 8, 2), ("p", "2024-01-01", "c", 1, None)]
    fact = spark.createDataFrame(rows, "project string, date string, article string, views long, rank int")
    assert lists.top_list_integrity(fact).first().order_ok
