import math
import os
from collections import Counter
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from viewtide.llm import class_model as module
from viewtide.llm.class_model import exchange, run_class_model, score_texts


def test_exchange_finds_alternating_classes():
    """Words 0 to 9 are always followed by words 10 to 19, and these by the first ten."""
    rng = np.random.default_rng(1)
    bigrams = np.zeros((20, 20))
    bigrams[:10, 10:], bigrams[10:, :10] = rng.integers(1, 50, (10, 10)), rng.integers(1, 50, (10, 10))
    found = exchange(bigrams, classes=4)
    assert not set(found[:10]) & set(found[10:])


def test_base_counts_and_held_out_gain(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    tokens = {r.doc_id: [*(r.text or "").encode().lower().split(), b"\n"] for r in rows}
    held = {d: crc32(str(d).encode()) % 7 == 2 for d in tokens}
    counts = Counter(t for d, words in tokens.items() if not held[d] for t in words)
    n, v = sum(counts.values()), len(counts)
    found = run_class_model(spark, folder).collect()
    assert len(found) == len(rows)
    for r in found:
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held[r.doc_id], len(words), sum(w in counts for w in words), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in words))
    assert sum(r.score for r in found if r.held_out) > 0.97 * sum(r.base_score for r in found if r.held_out)


def test_odd_rows(spark):
    docs = spark.createDataFrame([(1, None, 5), (None, "a b", 6), (3, "", 7), (3, "", 7)], "doc_id long, text string, units int")
    found = score_texts(spark, docs, F.lit(False)).collect()
    assert sorted(r.n_tokens for r in found) == [1, 1, 1, 3] and all(r.train_tokens == 6 and r.score < 0 for r in found)
    assert all(r.n_known == 0 and r.score < 0 for r in score_texts(spark, docs, F.lit(True)).collect())
    assert score_texts(spark, docs.limit(0), F.lit(False)).count() == 0


def test_seldom_words_have_classes_of_their_own(spark):
    """Made-up words: more than are kept as frequent, and some seen once, alike in their last letters but not in their neighbours."""
    fill = " ".join(f"w{i}" for i in range(62_000))
    texts = [fill, fill, *["north south " * 50, "east west " * 50] * 5]
    texts += [f"north n{i}qqq south" for i in range(20)] + [f"east e{i}qqq west" for i in range(20)]
    tried = ["north n3qqq south", "north e3qqq south", "east e3qqq west", "east n3qqq west"]
    docs = spark.createDataFrame(list(enumerate(tried + texts)), "doc_id long, text string")
    found = {r.doc_id: r.score for r in score_texts(spark, docs, F.col("doc_id") < len(tried)).filter("held_out").collect()}
    assert found[0] > found[1] + 0.5 and found[2] > found[3] + 0.5


def test_neighbours_of_words_are_not_collected(spark, monkeypatch):
    """Made-up words, so many that the sums of their neighbours take 32 MB."""
    rng = np.random.default_rng(3)
    texts = [" ".join(f"w{i}" for i in rng.permutation(62_000)) for _ in range(3)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    collected, to_pandas = [], type(docs).toPandas

    def measured(df):
        found = to_pandas(df)
        collected.append(found.memory_usage(deep=True).sum())
        return found

    monkeypatch.setattr(type(docs), "toPandas", measured)
    monkeypatch.setattr(module, "LEAST_GAIN", 100.0)  # two rounds are enough here
    score_texts(spark, docs, F.lit(False))
    assert collected and max(collected) < 10_000_000
