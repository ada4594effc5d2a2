import datetime as dt

from pyspark.sql import functions as F

from viewtide.functions.dates import day_range, parse_bound, parse_day, resolve_request_day
from viewtide.functions.keys import category_key, form_encode, title_of_key


def test_parse_day(spark):
    cases = [
        ("2024-01-05", dt.date(2024, 1, 5)),
        ("2024-1-5", dt.date(2024, 1, 5)),
        ("2024-02-30", None),
        ("2024/01/05", None),
        ("2024-01-05x", None),
        (" 2024-01-05", None),
        ("24-1-5", None),
        ("2024-001-05", None),
    ]
    df = spark.createDataFrame(cases, "s string, want date")
    assert [r.got for r in df.select(parse_day(F.col("s")).alias("got")).collect()] == [w for _, w in cases]


def test_default_day_is_yesterday(spark):
    df = spark.createDataFrame(
        [(None, dt.datetime(2025, 1, 31, 7)), ("", dt.datetime(2025, 1, 31, 7))], "d string, at timestamp"
    )
    got = [r[0] for r in df.select(resolve_request_day(F.col("d"), F.col("at"))).collect()]
    assert got == [dt.date(2025, 1, 30)] * 2


def test_backfill_bounds_and_ranges(spark):
    cases = [
        ("2024-02-28", "2024-03-01", 3),
        ("2024-01-01", "2024-01-01", 1),
        ("2024-01-03", "2024-01-01", 0),
        ("2024-01-01T12:00:00", "2024-01-03", 2),
        ("2024-01-01 06:30", "2024-01-02 06:30", 2),
        ("2024", "2024-01-02", None),
        ("2024/01/01", "2024-01-02", None),
        (None, "2024-01-02", None),
    ]
    df = spark.createDataFrame(cases, "a string, b string, want int")
    start, end = parse_bound(F.col("a")), parse_bound(F.col("b"))
    got = df.select(F.when(start.isNotNull() & end.isNotNull(), F.size(day_range(start, end))).alias("n")).collect()
    assert [r.n for r in got] == [w for *_, w in cases]


def test_keys_and_encoding(spark):
    df = spark.createDataFrame([("AC/DC",), ("What?_[x]*",), ("100%_é+ x",)], "t string")
    got = df.select(category_key(F.col("t")).alias("k"), form_encode(F.col("t")).alias("u")).collect()
    assert got[0].k == "raw/category_data/AC/DC.json"
    assert got[2].u == "100%25_%C3%A9%2B+x"
    back = spark.createDataFrame([(r.k,) for r in got], "k string").select(title_of_key(F.col("k"))).collect()
    assert [r[0] for r in back] == ["AC/DC", "What?_[x]*", "100%_é+ x"]
