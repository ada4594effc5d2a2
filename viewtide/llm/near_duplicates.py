"""Near-duplicate documents by an inverted join on MinHash coordinates.

A document's word shingles give a signature of `COORDINATES` minimum hashes.
Two documents whose shingle sets have Jaccard similarity s agree on each
coordinate with probability s, so linked documents (s >= 0.8) agree on at
least `MATCHES` of them except about three times in a million pairs.

1. Documents with equal shingle sets form one class; its least id stands for it.
2. Class representatives are posted under the values of `TRIPLES`, each of three
   coordinates.  Nearly all signatures that agree on `MATCHES` coordinates agree on
   one of them, and documents that share a few common phrases hardly ever do, so
   lists grow with groups of alike documents and not with the corpus.
3. Each list first proposes links to its most typical member only, so a group
   of n copies costs n comparisons.  These are confirmed on the full shingle sets
   and merged.
4. Lists that still hold several components are read together by the component of
   their most typical member, and the full shingle sets of the documents outside
   it are compared with all others there, which loses no connection.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, IntegerType

from viewtide.llm.common import hashed_words, table
from viewtide.operators.components import connected_components
from viewtide.session import broadcast_below, staged

COORDINATES = 48
MATCHES = 25
TYPICAL_PER_DOCUMENT = 3
BROADCAST_IDS = 2_000_000
# Groups of up to this many documents and shingles are compared in one task, larger ones in blocks of about that size.
SHORT_LIST = 2000
BLOCK_SHINGLES = 500_000

# All coordinates in threes, dealt in two ways.
TRIPLES = np.concatenate([np.random.default_rng(seed).permutation(COORDINATES).reshape(-1, 3) for seed in (100, 101)])

_MULTIPLIERS = np.random.default_rng(7).integers(1, 2**63, COORDINATES, dtype=np.uint64) | np.uint64(1)
_MIX = np.uint64(0x9E3779B97F4A7C15)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the text's word shingles.

    Words are runs of characters other than ASCII white space, with A to Z
    lower-cased.  A text of fewer words than `width` has its whole sequence
    as one shingle; a text without words has none.
    """
    coded = hashed_words(text)[-1]
    if not len(coded):
        return coded
    span = min(width, len(coded))
    rolled = np.full(len(coded) - span + 1, span, np.uint64)
    for k in range(span):
        rolled = (rolled ^ (rolled >> np.uint64(29))) * _MIX + coded[k : len(coded) - span + 1 + k]
    rolled ^= rolled >> np.uint64(32)
    return np.unique(rolled * _MIX)


def _signature(shingles: np.ndarray) -> np.ndarray:
    mixed = shingles ^ (shingles >> np.uint64(31))
    return np.array([(mixed * m).min() >> np.uint64(32) for m in _MULTIPLIERS], np.uint32)


def _signatures(width: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                shingles = shingle_set(text.as_py(), width)
                if len(shingles):
                    high, low = (int(x) for x in np.frombuffer(xxhash.xxh3_128_digest(shingles.tobytes()), np.int64))
                    rows.append((len(shingles), high, low, _signature(shingles).tobytes()))
                else:
                    rows.append((0, 0, 0, None))
            if rows:
                sizes, high, low, signatures = zip(*rows)
                columns = [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(high, pa.int64()), pa.array(low, pa.int64()), pa.array(signatures, pa.binary())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_shingles", "set_high", "set_low", "signature"])

    return run


def _values(signature: pd.Series) -> pd.Series:
    """A hash of each triple's place and coordinates."""
    if not len(signature):
        return pd.Series([], dtype="object")
    taken = np.frombuffer(b"".join(signature), np.uint32).reshape(len(signature), -1)[:, TRIPLES].astype(np.uint64)
    mixed = np.arange(1, len(TRIPLES) + 1, dtype=np.uint64) * _MIX
    for k in range(3):
        mixed = (mixed ^ (mixed >> np.uint64(29)) ^ taken[:, :, k]) * _MIX
    return pd.Series(list((mixed ^ (mixed >> np.uint64(32))).view(np.int64)))


def _matches(a: pd.Series, b: pd.Series) -> pd.Series:
    if not len(a):
        return pd.Series([], dtype="int32")
    left = np.frombuffer(b"".join(a), np.uint8).reshape(len(a), -1)
    right = np.frombuffer(b"".join(b), np.uint8).reshape(len(b), -1)
    return pd.Series((left == right).sum(axis=1).astype("int32"))


def _short(signature: pd.Series) -> pd.Series:
    """One byte of each coordinate: agreeing coordinates agree on it, so none is missed by counting it."""
    return pd.Series([np.frombuffer(s, np.uint32).astype(np.uint8).tobytes() for s in signature])


def _alike(width: int, percent: int):
    def run(batches: Iterator[tuple[pd.Series, ...]]) -> Iterator[pd.Series]:
        last, first = None, None
        for ids, left, right in batches:
            found = []
            for i, a, b in zip(ids, left, right):
                if i != last:
                    last, first = i, shingle_set(a, width)
                second = shingle_set(b, width)
                shared = len(np.intersect1d(first, second, assume_unique=True))
                found.append(100 * shared >= percent * (len(first) + len(second) - shared))
            yield pd.Series(found, dtype="bool")

    return run


def near_duplicates(spark: SparkSession, docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id, kept) for every row of `docs` (doc_id, text).

    Documents are linked when their shingle sets' intersection is at least
    `percent` % of their union.  component_id is the least doc_id reachable
    over links; kept marks that document.  Texts without words, and null
    texts, are linked with nothing.  Rows without a doc_id cannot be referred
    to: they come back with component_id null and kept true.  Rows repeating a
    doc_id count as copies of one document.  Other columns are not read.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    sets = staged(
        spark,
        docs.mapInArrow(_signatures(width), "doc_id long, n_shingles long, set_high long, set_low long, signature binary"),
        "signatures",
    )
    full = sets.filter("n_shingles > 0 and doc_id is not null")
    classes = full.groupBy("set_high", "set_low").agg(F.min("doc_id").alias("stands"), F.count(F.lit(1)).alias("copies"))
    copied = staged(spark, classes.filter("copies > 1").drop("copies"), "classes")
    same = full.select("doc_id", "set_high", "set_low").join(copied, ["set_high", "set_low"])
    copies = staged(spark, same.select(F.col("stands").alias("a"), F.col("doc_id").alias("b")), "copies")
    singles = full.join(copies.filter("a != b").select(F.col("b").alias("doc_id")), "doc_id", "left_anti")

    posted = staged(spark, _postings(singles, percent), "postings")
    tested = _typical_links(posted, percent)
    links = copies.unionAll(_confirmed(spark, docs, tested, width, percent))
    merged = connected_components(spark, links)
    links = staged(spark, _links_between(spark, docs, posted, merged, width, percent), "links")
    found = merged.select(F.col("node").alias("doc_id"), F.col("component").alias("component_id"))
    if not links.isEmpty():
        joined = connected_components(spark, links).select(F.col("node").alias("component_id"), F.col("component").alias("least"))
        alone = joined.join(found, "component_id", "left_anti").select(F.col("component_id").alias("doc_id"), "component_id")
        found = found.unionAll(alone).join(joined, "component_id", "left").select("doc_id", F.coalesce("least", "component_id").alias("component_id"))
    component = F.coalesce("component_id", "doc_id")
    return sets.join(found, "doc_id", "left").select(
        "doc_id", "n_shingles", component.alias("component_id"), F.coalesce(component == F.col("doc_id"), F.lit(True)).alias("kept")
    )


def _postings(singles: DataFrame, percent: int) -> DataFrame:
    """(value, doc_id, n, short, typical): the postings of values that two documents or more have."""
    least = -(-percent // (100 - percent)) if percent < 100 else 1 << 30
    values = F.pandas_udf(_values, "array<long>")
    posted = singles.filter(F.col("n_shingles") >= least).select("doc_id", F.explode(values("signature")).alias("value"))
    shared = posted.groupBy("value").agg(F.count(F.lit(1)).alias("listed")).filter("listed > 1")
    lists = posted.join(shared, "value").groupBy("doc_id").agg(F.collect_list("value").alias("lists"), F.sum("listed").alias("typical"))
    short = F.pandas_udf(_short, "binary")
    sizes = singles.select("doc_id", F.col("n_shingles").alias("n"), "signature")
    return lists.join(sizes, "doc_id").select("doc_id", "typical", "n", short("signature").alias("short"), F.explode("lists").alias("value"))


def _near_sizes(percent: int):
    return (F.col("n_a") * 100 >= F.col("n_b") * percent) & (F.col("n_b") * 100 >= F.col("n_a") * percent)


def _typical_links(posted: DataFrame, percent: int) -> DataFrame:
    """Links of each document to the most typical members of its lists, at most a few for each document."""
    # Spark would move the filter on matches below a deterministic function and count them a second time.
    count = F.pandas_udf(_matches, IntegerType()).asNondeterministic()
    typical = posted.groupBy("value").agg(
        F.max(F.struct("typical", (-F.col("doc_id")).alias("minus_id"), "n", "short")).alias("top"), F.count(F.lit(1)).alias("size")
    ).filter("size > 1")
    typical = typical.select("value", (-F.col("top.minus_id")).alias("a"), F.col("top.n").alias("n_a"), F.col("top.short").alias("short_a"))
    pairs = posted.select("value", F.col("doc_id").alias("b"), F.col("n").alias("n_b"), "short").join(typical, "value")
    pairs = pairs.filter((F.col("a") != F.col("b")) & _near_sizes(percent)).select("a", "b", "short_a", "short").distinct()
    counted = pairs.select("a", "b", count("short_a", "short").alias("matches")).filter(F.col("matches") >= MATCHES)
    return _likeliest(counted.select(F.col("b").alias("a"), F.col("a").alias("b"), "matches"))


def _likeliest(pairs: DataFrame) -> DataFrame:
    """The pairs (a, b, matches) with most matches for each a, a few for each."""
    order = Window.partitionBy("a").orderBy(F.col("matches").desc(), "b")
    return pairs.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= TYPICAL_PER_DOCUMENT).select("a", "b")


def _links_between(spark: SparkSession, docs: DataFrame, posted: DataFrame, merged: DataFrame, width: int, percent: int) -> DataFrame:
    """Links (a, b) between components that meet in a list, enough of them to connect all that are linked.

    Lists of one component give nothing.  The others form one group for each
    component that holds a list's most typical member.  Only documents outside
    that component ask for links.  In a large group, blocks of those that ask
    each meet all blocks of the group, so its size counts only as often as there
    are such blocks.
    """
    member = posted.join(merged.withColumnRenamed("node", "doc_id"), "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id"))
    lists = member.groupBy("value").agg(
        F.max(F.struct("typical", (-F.col("doc_id")).alias("minus_id"), "component")).alias("top"), F.min("component").alias("low"), F.max("component").alias("high")
    ).filter("low != high").select("value", F.col("top.component").alias("main"))
    member = staged(spark, member.join(lists, "value").select("main", "doc_id", "n", "component").distinct(), "mixed_lists")

    def blocks(asked: Column) -> Column:
        documents, shingles = F.count_if(asked) / SHORT_LIST, F.sum(F.when(asked, F.col("n"))) / BLOCK_SHINGLES
        return F.ceil(F.greatest(documents, shingles)).cast("int")

    def block(of: str) -> Column:
        return F.pmod(F.xxhash64("doc_id"), F.col(of)).cast("int")

    def cells(of: str, cell: Callable[[Column], Column]) -> Column:
        return F.transform(F.sequence(F.lit(0), F.col(of) - 1), cell)

    outside = F.col("component") != F.col("main")
    dealt = member.join(member.groupBy("main").agg(blocks(outside).alias("asking"), blocks(F.lit(True)).alias("asked")), "main")
    answers = cells("asking", lambda k: F.struct(k.alias("asking"), block("asked").alias("asked")))
    asks = cells("asked", lambda k: F.struct(block("asking").alias("asking"), k.alias("asked")))
    dealt = dealt.select("main", "doc_id", "component", F.explode(F.when(outside, F.array_union(asks, answers)).otherwise(answers)).alias("cell"))
    sets = _shingle_sets(spark, docs, member.select("doc_id").distinct(), width)
    return dealt.join(sets, "doc_id").groupBy("main", "cell").applyInArrow(_linked_components(percent), "a long, b long").distinct()


def _shingle_sets(spark: SparkSession, docs: DataFrame, wanted: DataFrame, width: int) -> DataFrame:
    """(doc_id, shingles) of the wanted documents; one with several texts has a row for each."""

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            held = pa.array([shingle_set(text.as_py(), width).tobytes() for text in batch.column("text")], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), held], names=["doc_id", "shingles"])

    wanted = staged(spark, wanted, "wanted")
    texts = docs.join(broadcast_below(wanted, wanted.count(), BROADCAST_IDS), "doc_id", "left_semi")
    return texts.select("doc_id", "text").mapInArrow(sets, "doc_id long, shingles binary").filter(F.length("shingles") > 0).distinct()


def _linked_components(percent: int):
    """Compares the documents outside a group's main component with all others at hand.

    Components are merged as links are found, so there are fewer links than components.
    """

    def run(key: tuple, group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s.as_py(), np.uint64) for s in group["shingles"]]
        component, n = group["component"].to_numpy().copy(), np.array([len(s) for s in sets])
        shared_by = _sharing(sets, n)
        links = []
        for x in np.flatnonzero(component != key[0].as_py()):
            shared = shared_by(x)
            alike = (100 * shared >= percent * (n[x] + n - shared)) & (component != component[x])
            if alike.any():
                together = np.unique(np.append(component[alike], component[x]))
                links += [(together[0], c) for c in together[1:]]
                component[np.isin(component, together)] = together[0]
        a, b = zip(*links) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _sharing(sets: list[np.ndarray], n: np.ndarray) -> Callable[[int], np.ndarray]:
    """A function that counts the shingles one set shares with each set.

    Shingles that most sets have are columns of a matrix, which is no larger than
    twice all sets; the others have lists of their sets.
    """
    column = np.unique(np.concatenate(sets), return_inverse=True)[1]
    held, row = np.bincount(column), np.repeat(np.arange(len(n)), n)
    common = held * 2 > len(n)
    in_common = common[column]
    matrix = np.zeros((len(n), common.sum()), np.float32)
    matrix[row[in_common], (np.cumsum(common) - 1)[column[in_common]]] = 1

    listed = ~in_common & (held[column] > 1)
    column, row = column[listed], row[listed]
    by_column = row[np.argsort(column, kind="stable")]
    held = np.bincount(column, minlength=len(held))
    starts, firsts = np.cumsum(held) - held, np.searchsorted(row, np.arange(len(n) + 1))

    def shared_by(x: int) -> np.ndarray:
        own = column[firsts[x] : firsts[x + 1]]
        sizes = held[own]
        places = np.repeat(starts[own] - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
        return (matrix @ matrix[x]).astype(np.int64) + np.bincount(by_column[places], minlength=len(n))

    return shared_by


def _confirmed(spark: SparkSession, docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs whose full shingle sets are alike enough; reads the texts of these documents only."""
    pairs = staged(spark, pairs, "pairs")
    wanted = staged(spark, pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct(), "wanted")
    wanted = broadcast_below(wanted, wanted.count(), BROADCAST_IDS)
    texts = docs.join(wanted, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    texts = staged(spark, texts, "texts")
    alike = F.pandas_udf(_alike(width, percent), BooleanType())
    first = texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a"))
    second = texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b"))
    both = pairs.join(first, "a").join(second, "b")
    return staged(spark, both.filter(alike("a", "text_a", "text_b")).select("a", "b"), "links")


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents over two-word shingles, one row for each document."""
    return near_duplicates(spark, table(spark, data_dir, "documents"), width=2)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents without near copies of an earlier one, over five-word shingles; columns stay as they are.

    Of rows repeating a doc_id one stays; rows without a doc_id stay.
    """
    groups = staged(spark, near_duplicates(spark, docs), "groups")
    dropped = groups.filter("not kept").select("doc_id").distinct()
    repeated = groups.filter("doc_id is not null").groupBy("doc_id").count().filter("count > 1").select("doc_id")
    dropped, repeated = (broadcast_below(ids, ids.count(), BROADCAST_IDS) for ids in (dropped, repeated))
    kept = docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
    if repeated.isEmpty():
        return kept
    once = kept.join(repeated, "doc_id", "left_semi").select(*docs.columns).dropDuplicates(["doc_id"])
    return kept.join(repeated, "doc_id", "left_anti").select(*docs.columns).unionByName(once)
