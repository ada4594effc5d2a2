import random
import re

from viewtide.llm.contamination import benchmark_matches, benchmark_windows, contamination, drop_contaminated
from pyspark.sql import functions as F


def words(text):
    lower = "".join(c.lower() if "A" <= c <= "Z" else c for c in text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower)


def brute_force(docs, items):
    found = {}
    for doc_id, text in docs:
        w, hit, names = words(text), set(), set()
        for item_id, item in items:
            v = words(item)
            for k in range(max(1, len(v) - 12) if v else 0):
                window = v[k : k + 13]
                for i in range(len(w) - len(window) + 1):
                    if w[i : i + len(window)] == window:
                        hit |= set(range(i, i + len(window)))
                        names.add(str(item_id))
        found[doc_id] = (len(w), len(hit), sorted(names), bool(hit) and 20 * len(hit) >= len(w))
    return found


def test_equals_brute_force(spark):
    """Invented texts over few words, with benchmark passages copied whole, cut and overlapping."""
    rng = random.Random(5)
    vocabulary = ["a", "b", "É", "é", "x1", "the", "of", "zz"]
    items = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 5, 12, 13, 14, 30])))) for i in range(40)]
    items += [(100, ""), (101, None), (102, "--"), (103, items[7][1].upper()), (104, "nowhere-seen")]
    docs = []
    for i in range(80):
        parts = [" ".join(rng.choices(vocabulary[2:], k=rng.randint(0, 60)))]
        for _ in range(rng.choice([0, 1, 3])):
            passage = (rng.choice(items)[1] or "").split()
            parts += [", ".join(passage[rng.randint(0, 1) :]), " ".join(rng.choices(vocabulary, k=3))]
        docs.append((i, "\n".join(parts)))
    docs += [(200, None), (201, ""), (202, "?!"), (203, "THE the The")]
    found = contamination(spark, spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"))
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"], r.contaminated) for r in found.collect()} == brute_force(docs, items)


def test_near_places(spark):
    items = spark.createDataFrame([(1, "red green blue black")], "item_id long, text string")
    docs = spark.createDataFrame([(1, "red green blue black"), (2, "green black red x blue"), (3, "black red")], "doc_id long, text string")
    windows = benchmark_windows(items).withColumn("window", F.lit("w"))
    found = {(r.doc_id, r.exact) for r in benchmark_matches(spark, docs, windows, slack=3).collect()}
    assert (1, True) in found and (2, False) in found


def test_odd_tables(spark):
    docs = spark.createDataFrame([(1, "a b c d", "x"), (None, "a b c d", "y"), (3, None, "z")], "doc_id long, text string, window string")
    items = spark.createDataFrame([(7, "a b c d"), (None, "c d")], "item_id long, text string")
    found = {r.doc_id: (r.n_hit, r["items"]) for r in contamination(spark, docs, items).collect()}
    assert found == {1: (4, ["7"]), None: (0, []), 3: (0, [])}
    assert contamination(spark, docs.limit(0), items).count() == 0
    assert contamination(spark, docs, items.limit(0)).filter("contaminated").count() == 0


def test_stage_keeps_columns(spark, tmp_path):
    spark.createDataFrame([(7, "a b c d")], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs = spark.createDataFrame([(1, "a b c d", "x"), (None, "a b c d", "y"), (3, None, "z")], "doc_id long, text string, window string")
    kept = drop_contaminated(spark, docs, str(tmp_path))
    assert kept.columns == docs.columns
    assert {r.window for r in kept.collect()} == {"y", "z"}
