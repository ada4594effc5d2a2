from viewtide.operators.categories import UNKNOWN_TITLE, classify_lenient, classify_strict
from viewtide.operators.views import first_item_titles, flatten_views

N = '"normalized":[{"from":"A_b","to":"A b"}]'

VIEWS = [
    '{"items":[{"year":"2024","month":"01","day":"02","articles":[{"article":"A_b","views":90,"rank":1},'
    '{"article":"Solo","views":40,"rank":2}]}]}',
    '{"items":[{"year":"2024","month":"01","day":"06","articles":[{"article":"A_b","views":3,"rank":1}]},'
    '{"year":"2024","month":"01","day":"07","articles":[{"article":"C_d","views":3000000000,"rank":1}]}]}',
    '{"items":[{"year":"2024","day":"05","articles":[{"article":"A_b","rank":1}]}]}',
    '{"items":[{"year":"2024","month":"01","day":"03","articles":[]}]}',
    '{"items":[]}',
    "{}",
    '{"items":',
    None,
]


def test_flatten_views_cases(spark):
    docs = spark.createDataFrame([("p", b) for b in VIEWS], "project string, body string")
    got = sorted(tuple(r) for r in flatten_views(docs).collect())
    assert got == sorted(
        [
            ("p", "2024-01-02", "A_b", 90, 1),
            ("p", "2024-01-02", "Solo", 40, 2),
            ("p", "2024-01-06", "A_b", 3, 1),
            ("p", "2024-01-07", "C_d", 3000000000, 1),
            ("p", "2024-05", "A_b", None, 1),
        ]
    )


def test_first_item_titles(spark):
    docs = spark.createDataFrame([("p", VIEWS[1])], "project string, body string")
    assert [r.title for r in first_item_titles(docs).collect()] == ["A_b"]


CATEGORY_CASES = [
    ("normal", '{"query":{%s,"pages":{"1":{"categories":[{"title":"X"},{"title":"Y"}]}}}}' % N, None, ["X", "Y"]),
    ("no list", '{"query":{%s,"pages":{"-1":{"missing":""}}}}' % N, None, []),
    ("null title", '{"query":{%s,"pages":{"1":{"categories":[{"title":null}]}}}}' % N, None, [None]),
    ("continue", '{"continue":{},"query":{%s,"pages":{"1":{"categories":[{"title":"X"}]}}}}' % N, None, ["X"]),
    (
        "two pages",
        '{"query":{%s,"pages":{"9":{"categories":[{"title":"X"}]},"1":{"categories":[{"title":"Y"}]}}}}' % N,
        None,
        ["X"],
    ),
    ("not normalized", '{"query":{"pages":{"1":{"title":"Solo","categories":[{"title":"X"}]}}}}', "no_title", None),
    ("no from", '{"query":{"normalized":[{"to":"A b"}],"pages":{"1":{}}}}', "no_title", None),
    ("empty normalized", '{"query":{"normalized":[],"pages":{"1":{}}}}', "no_title", None),
    ("empty pages", '{"query":{%s,"pages":{}}}' % N, "no_pages", None),
    ("null page", '{"query":{%s,"pages":{"1":null}}}' % N, "no_pages", None),
    ("error body", '{"error":{"code":"x"}}', "no_pages", None),
    ("lacks title", '{"query":{%s,"pages":{"1":{"categories":[{"ns":14}]}}}}' % N, "bad_categories", None),
    ("null list", '{"query":{%s,"pages":{"1":{"categories":null}}}}' % N, "bad_categories", None),
    ("truncated", '{"query":', "malformed", None),
    ("unreadable", None, "unreadable", None),
]


def _docs(spark):
    return spark.createDataFrame(
        [("p", f"raw/category_data/{name}.json", body) for name, body, _, _ in CATEGORY_CASES],
        "project string, key string, body string",
    )


def test_strict_category_rules(spark):
    got = {r.key: r for r in classify_strict(_docs(spark)).collect()}
    for name, _, reason, cats in CATEGORY_CASES:
        r = got[f"raw/category_data/{name}.json"]
        assert r.reject_reason == reason, name
        if reason is None:
            assert (r.title, r.categories) == ("A_b", cats), name


def test_strict_counts_accept_plus_reject_equals_found(spark):
    classified = classify_strict(_docs(spark))
    accepted = classified.where("reject_reason is null").count()
    assert accepted == 5
    assert accepted + classified.where("reject_reason is not null").count() == len(CATEGORY_CASES)


def test_recovered_titles_from_key(spark):
    got = {r.key: r for r in classify_strict(_docs(spark), recover_titles=True).collect()}
    r = got["raw/category_data/not normalized.json"]
    assert (r.title, r.categories, r.reject_reason, r.title_from_key) == ("not normalized", ["X"], None, True)
    assert got["raw/category_data/normal.json"].title_from_key is False


def test_lenient_rules(spark):
    out = classify_lenient(_docs(spark))
    accepted = sorted(
        (r.key.split("/")[-1], r.article_title, tuple(r.article_categories))
        for r in out.where("reject_reason is null").collect()
    )
    assert accepted == sorted(
        [
            ("normal.json", "A_b", ("X", "Y")),
            ("no list.json", "A_b", ()),
            ("null title.json", "A_b", (None,)),
            ("continue.json", "A_b", ("X",)),
            ("two pages.json", "A_b", ("X",)),
            ("two pages.json", "A_b", ("Y",)),
            ("not normalized.json", UNKNOWN_TITLE, ("X",)),
            ("no from.json", UNKNOWN_TITLE, ()),
            ("empty normalized.json", UNKNOWN_TITLE, ()),
        ]
    )
    assert out.where("reject_reason is not null").count() == 7
