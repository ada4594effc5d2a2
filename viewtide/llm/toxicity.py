"""Score texts for toxicity with boosted trees over a few dense features.

The features are densities of lexicon words, how often they stand near a word
for "you", and the rates of capitals, exclamation and question marks, symbols
and obfuscated words.  The lexicon has two parts: common insults, and word
beginnings that labelled toxic texts hold far more often than clean ones.  An
isotonic regression on rows that the trees have not seen turns their margin
into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.common import in_fold, table
from viewtide.session import broadcast_below, staged

# Common English insults.
INSULTS = """
    bastard clown creep crap disgusting dumb dumbass fool freak garbage hideous idiot idiotic imbecile jerk
    liar loser lunatic moron moronic pathetic pig rubbish scum scumbag shit shut stupid sucker trash ugly
    useless vermin vile worthless
""".split()
# Words for the person spoken to, in English, German, French and Spanish.
SECOND_PERSON = "you your yours yourself u ur du dich dir dein deine ihr euch euer tu te toi ton ta tes vous votre vos tú ti tuyo usted ustedes vosotros".split()
# Digits and signs written for letters.
LOOKALIKES = str.maketrans("013457@$!", "oieastasi")

MOST_LABELLED = 50_000
MOST_STEMS = 1_000
# Words whose kind a task remembers at once, and rows that it hands back at once.
REMEMBERED = 100_000
HANDED_BACK = 50_000
NEAR_WORDS = 3
FEATURES = ["n_words", "insults", "insult_density", "stems", "stem_density", "near_you", "capitals", "shouted", "exclamations", "questions", "symbols", "obfuscated"]
_INSULT, _STEM, _YOU, _SHOUTED, _OBFUSCATED = 1, 2, 4, 8, 16
_STRIPPED = ".,;:!?\"'()[]{}<>«»„“”‘’…-*_"


def _stems(word: str) -> list[str]:
    """The word itself and its beginnings of 4 to 6 letters."""
    return [f"{word}$", *(word[:n] for n in (4, 5, 6) if len(word) > n)]


class _WordKinds(dict):
    """What each word counts as, remembered while a task runs."""

    def __init__(self, stems: frozenset[str]) -> None:
        super().__init__()
        self.stems, self.insults, self.second = stems, frozenset(INSULTS), frozenset(SECOND_PERSON)

    def __missing__(self, word: str) -> int:
        bare = word.strip(_STRIPPED)
        lower = bare.lower()
        mixed = re.search(r"[^\W\d_][\d@$!*#]+[^\W\d_]", bare) is not None
        plain = lower.translate(LOOKALIKES) if mixed else lower
        kind = _INSULT * (plain in self.insults) | _STEM * any(s in self.stems for s in _stems(plain)) | _YOU * (lower in self.second)
        kind |= _SHOUTED * (len(bare) > 2 and bare.isupper()) | _OBFUSCATED * mixed
        if len(self) > REMEMBERED:
            self.clear()
        self[word] = kind
        return kind


def _features(text: str | None, kinds: _WordKinds) -> list[float]:
    text = text or ""
    words = text.split()
    n, chars = max(len(words), 1), max(len(text), 1)
    kind = np.fromiter(map(kinds.__getitem__, words), np.uint8, len(words))
    hit = (kind & (_INSULT | _STEM)) > 0
    near = 0
    if hit.any():
        you = np.flatnonzero(kind & _YOU)
        at = np.flatnonzero(hit)
        after = np.searchsorted(you, at)
        near = sum(any(abs(int(you[j]) - int(p)) <= NEAR_WORDS for j in (k - 1, k) if 0 <= j < len(you)) for p, k in zip(at, after))
    raw = np.frombuffer(text.encode("utf-8", "replace"), np.uint8)
    letters = raw | 0x20
    capitals = int(((raw >= 65) & (raw <= 90)).sum()) / max(int(((letters >= 97) & (letters <= 122)).sum()), 1)
    insults, stems = int(((kind & _INSULT) > 0).sum()), int(((kind & _STEM) > 0).sum())
    symbols = sum(text.count(c) for c in "*#@$%^&~") / chars
    return [
        float(len(words)), float(insults), insults / n, float(stems), stems / n, near / n, capitals, float(((kind & _SHOUTED) > 0).sum()) / n,
        text.count("!") / chars, text.count("?") / chars, symbols, float(((kind & _OBFUSCATED) > 0).sum()) / n,
    ]


def text_features(docs: DataFrame, stems: frozenset[str]) -> DataFrame:
    """The other columns of `docs` (text, and scalars) with FEATURES in place of text."""
    kept = [c for c in docs.columns if c != "text"]
    schema = ", ".join([*(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema if f.name != "text"), *(f"{n} double" for n in FEATURES)])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = _WordKinds(stems)
        for batch in batches:
            found = np.array([_features(t.as_py(), kinds) for t in batch.column("text")], float).reshape(-1, len(FEATURES))
            yield pa.RecordBatch.from_arrays([*map(batch.column, kept), *map(pa.array, found.T.copy())], names=[*kept, *FEATURES])

    return docs.mapInArrow(run, schema)


def toxic_stems(labelled: DataFrame) -> frozenset[str]:
    """Word beginnings that toxic texts of `labelled` (text, toxic) hold at least 20 times as often as others; at most MOST_STEMS."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for toxic in (0, 1):
                found: Counter[str] = Counter()
                texts = {t for t in batch["text"][batch["toxic"] == toxic] if t}
                for text in texts:
                    found.update({s for w in set(text.lower().split()) for s in _stems(w.strip(_STRIPPED)) if len(s) > 3})
                found[""] = len(texts)
                rows = iter(found.items())
                while some := list(islice(rows, HANDED_BACK)):
                    yield pd.DataFrame(some, columns=["stem", "held_by"]).assign(toxic=toxic)

    counted = labelled.mapInPandas(count, "stem string, toxic int, held_by long")
    toxic, clean = (F.sum(F.when(F.col("toxic") == k, F.col("held_by")).otherwise(0)) for k in (1, 0))
    sums = counted.groupBy("stem").agg(toxic.alias("in_toxic"), clean.alias("in_clean"))
    sums = sums.filter("in_toxic > 0")
    sums = staged(labelled.sparkSession, sums, "stems")
    all_rows = sums.filter("stem = ''").first()
    if all_rows is None:
        return frozenset()
    n_toxic, n_clean = all_rows.in_toxic, max(all_rows.in_clean, 1)
    often = (F.col("in_toxic") >= max(4, 0.004 * n_toxic)) & (F.col("stem") != "")
    far_more = F.col("in_toxic") * n_clean >= (F.col("in_clean") + 0.5) * 20 * n_toxic
    best = sums.filter(often & far_more).orderBy(F.col("in_toxic").desc(), "stem").limit(MOST_STEMS).collect()
    return frozenset(r.stem for r in best)


def score_toxicity(spark: SparkSession, docs: DataFrame, labels: DataFrame, folds: int = 5, held_fold: int = 0) -> DataFrame:
    """(doc_id, held_out, score, predicted) for every row of `docs` (doc_id, text).

    Learns from documents with a label in `labels` (doc_id, toxic) that are
    not in the held-out fold, at most about MOST_LABELLED of them, chosen by a
    hash of their ids.  Null texts count as empty.  If there is no toxic or no
    clean row to learn from, every score is the share of toxic rows (0 without
    any row).  Rows without a doc_id are scored like others.
    """
    docs = docs.select("doc_id", "text")
    known = labels.filter("toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    known = known.filter(~in_fold(F.col("doc_id"), folds, held_fold) & F.col("doc_id").isNotNull())
    share = MOST_LABELLED / max(known.count(), 1)
    place = F.pmod(F.xxhash64(F.lit("labelled"), "doc_id"), F.lit(1_000_000))
    known = staged(spark, known.filter(place < int(share * 1_000_000) + 1).select("doc_id", "toxic", (place % 4 == 0).alias("checks")), "labelled")
    labelled = staged(spark, docs.join(broadcast_below(known, known.count(), 2 * MOST_LABELLED), "doc_id"), "labelled")
    stems = toxic_stems(labelled.filter("not checks").select("text", "toxic"))
    rows = staged(spark, text_features(labelled, stems), "features")

    assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
    seen = {(r.checks, r.toxic): r["count"] for r in rows.groupBy("checks", "toxic").count().collect()}
    held = in_fold(F.col("doc_id"), folds, held_fold).alias("held_out")
    if not (seen.get((False, 0)) and seen.get((False, 1))):
        score = F.lit(sum(n for (_, toxic), n in seen.items() if toxic) / max(sum(seen.values()), 1))
        return docs.select("doc_id", held, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
    trees = GBTClassifier(labelCol="toxic", maxIter=20, maxDepth=3, stepSize=0.3, seed=11).fit(assemble.transform(rows.filter("not checks")))

    def margins(features: DataFrame) -> DataFrame:
        return trees.transform(assemble.transform(features)).withColumn("margin", vector_to_array("rawPrediction")[1]).drop("features", "rawPrediction", "probability", "prediction")

    checks = rows.filter("checks") if seen.get((True, 0)) and seen.get((True, 1)) else rows
    calibrated = IsotonicRegression(featuresCol="margin", labelCol="toxic", predictionCol="score").fit(margins(checks))
    scored = calibrated.transform(margins(text_features(docs, stems)))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score")))
    return scored.select("doc_id", held, score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))


def run_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """A calibrated toxicity score for every document."""
    return score_toxicity(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents not predicted toxic, with their columns; rows without a doc_id stay."""
    bad = score_toxicity(spark, docs, table(spark, data_dir, "labels")).filter("predicted = 1").select("doc_id").distinct()
    bad = staged(spark, bad, "toxic")
    return docs.join(broadcast_below(bad, bad.count(), 2_000_000), "doc_id", "left_anti").select(*docs.columns)
