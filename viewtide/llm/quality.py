"""Score texts for quality with learned subword embeddings.

Every word, pair of neighbouring words and run of three or four bytes has a
vector, found by a hash.  A document is the average of its vectors; a softmax
over two classes gives its score.  Vectors and output weights are learned
together by stochastic gradient descent.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.common import hashed_words, in_fold, table
from viewtide.session import broadcast_below, staged

#: Documents to learn from, at most about.
MOST_LABELLED = 10_000
BUCKET_BITS = 17
DIMENSIONS = 8
#: Documents shown while learning; fewer than this are shown repeatedly.
STEPS = 50_000
RATE = 1.0
GOOD_FROM = 0.3

_TABLES = np.random.default_rng(7).integers(0, 2**32, (4, 256), dtype=np.uint32)


def _buckets(text: str | None) -> np.ndarray:
    """The buckets of everything in the text that has a vector.

    A pair of words goes by the difference of their hashes, so all repeated
    words share a bucket.
    """
    raw = np.frombuffer((text or "").encode("utf-8", "replace"), np.uint8)
    words = hashed_words(text)[3]
    parts = [words, (words[1:] - words[:-1]) * np.uint64(0x9E3779B97F4A7C15)]
    found = [(p >> np.uint64(64 - BUCKET_BITS)).astype(np.uint32) for p in parts]
    if len(raw) >= 4:
        three = _TABLES[0][raw[:-2]] ^ _TABLES[1][raw[1:-1]] ^ _TABLES[2][raw[2:]]
        found += [three >> np.uint32(32 - BUCKET_BITS), (three[:-1] ^ _TABLES[3][raw[3:]]) >> np.uint32(32 - BUCKET_BITS)]
    return np.concatenate(found)


def learn_buckets(labels: np.ndarray, documents: list[tuple[np.ndarray, np.ndarray]], seed: int = 5) -> tuple[np.ndarray, float]:
    """What each bucket and what the class itself add to the log odds of label 1.

    A document is its distinct buckets and the share of each.  The class with
    the greater softmax output depends on the average vector's product with the
    output weights, so after learning one number for each bucket is enough.
    """
    rng = np.random.default_rng(seed)
    vectors = rng.uniform(-1, 1, (1 << BUCKET_BITS, DIMENSIONS)).astype(np.float32) / DIMENSIONS
    weights = np.zeros((DIMENSIONS, 2), np.float32)
    bias = np.log(np.bincount(labels, minlength=2) / len(labels)).astype(np.float32)
    for step in range(STEPS):
        if step % len(labels) == 0:
            order = rng.permutation(len(labels))
        at = order[step % len(labels)]
        buckets, shares = documents[at]
        if not len(buckets):
            continue
        average = shares @ vectors[buckets]
        out = average @ weights + bias
        out = np.exp(out - out.max())
        wrong = out / out.sum()
        wrong[labels[at]] -= 1
        wrong *= RATE * (1 - step / STEPS)
        back = weights @ wrong
        weights -= np.outer(average, wrong)
        vectors[buckets] -= shares[:, None] * back
    return vectors @ (weights[:, 1] - weights[:, 0]), float(bias[1] - bias[0])


def _learn(labelled: DataFrame) -> tuple[np.ndarray, float]:
    """Learn from `labelled` (doc_id, text, quality), a bounded number of rows, both qualities among them."""

    def counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc_id, text, label in zip(batch["doc_id"], batch["text"], batch["quality"]):
                buckets, times = np.unique(_buckets(text), return_counts=True)
                shares = (times / max(times.sum(), 1)).astype(np.float32)
                yield pd.DataFrame({"doc_id": [doc_id], "label": [label], "buckets": [buckets.tobytes()], "shares": [shares.tobytes()]})

    def learned(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = pd.concat(batches).sort_values(["doc_id", "buckets", "shares"])
        documents = [(np.frombuffer(b, np.uint32), np.frombuffer(s, np.float32)) for b, s in zip(rows["buckets"], rows["shares"])]
        adds, bias = learn_buckets(rows["label"].to_numpy(np.int64), documents)
        yield pd.DataFrame({"adds": [adds.astype(np.float32).tobytes()], "bias": [bias]})

    features = staged(labelled.sparkSession, labelled.mapInPandas(counted, "doc_id long, label int, buckets binary, shares binary"), "subwords")
    model = features.coalesce(1).mapInPandas(learned, "adds binary, bias double").first()
    return np.frombuffer(model.adds, np.float32), model.bias


def score_quality(spark: SparkSession, docs: DataFrame, labels: DataFrame, folds: int = 5, held_fold: int = 0) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs` (doc_id, text).

    Learns from documents with a label in `labels` (doc_id, quality) that are
    not in the held-out fold, at most about MOST_LABELLED of them, chosen by a
    hash of their ids; a document with several labels counts as the greatest.
    Null texts count as empty, and empty texts get the share of good ones.  If
    there is no good or no bad row to learn from, so does every text (0 without
    any row).  Rows without a doc_id are scored like others.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    known = labels.filter("quality is not null").groupBy("doc_id").agg(F.max("quality").cast("int").alias("quality"))
    known = known.filter(~in_fold(F.col("doc_id"), folds, held_fold) & F.col("doc_id").isNotNull())
    share = MOST_LABELLED / max(known.count(), 1)
    known = staged(spark, known.filter(F.pmod(F.xxhash64(F.lit("quality"), "doc_id"), F.lit(1_000_000)) < int(share * 1_000_000) + 1), "labelled")
    labelled = staged(spark, docs.join(broadcast_below(known, known.count(), 2 * MOST_LABELLED), "doc_id"), "labelled")
    seen = {r.quality: r["count"] for r in labelled.groupBy("quality").count().collect()}
    held = in_fold(F.col("doc_id"), folds, held_fold).alias("held_out")
    predicted = (F.col("score") >= GOOD_FROM).cast("int").alias("predicted")
    if not (seen.get(0) and seen.get(1)):
        constant = F.lit(sum(n for q, n in seen.items() if q) / max(sum(seen.values()), 1))
        return docs.select("doc_id", held, constant.alias("score")).select("*", predicted)
    model = spark.sparkContext.broadcast(_learn(labelled))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        adds, bias = model.value
        for batch in batches:
            found = [adds[b].mean(dtype=float) if len(b) else 0.0 for b in map(_buckets, batch["text"])]
            yield pd.DataFrame({"doc_id": batch["doc_id"], "score": 1 / (1 + np.exp(-np.array(found, float) - bias))})

    return docs.mapInPandas(score, "doc_id long, score double").select("doc_id", held, "score", predicted)


def run_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """The probability that each document is of good quality."""
    return score_quality(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
