"""Remove passages that an earlier document holds already, by prefix-free parsing.

Every string of `width` bytes counts, wherever it begins.  Ordering all of
them would move the corpus many times over, so texts are parsed first:

1. Rolling-hash triggers cut each text into overlapping phrases.  A string's
   trigger is its 20-byte piece of least hash, so it depends on the string
   alone, and every string lies in the phrase of its trigger.
2. Equal phrases of the whole corpus meet in one dictionary.  A phrase that an
   earlier document holds is repeated as a whole, with all strings in it.  This
   settles the inside of long repeats, at a row for some 16 bytes.
3. Where phrases share a trigger but differ, a repeat may begin or end.  A
   string also holds either the bytes before its trigger or those after it, so
   these have to be shared too.  Only where they are, the strings themselves,
   the phrases' suffixes, are put in order.

Phrases and suffixes are ordered by 64-bit hashes: equal ones stand together
in that order just as in the alphabet's.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.llm.common import table
from viewtide.session import staged

WIDTH = 50
TRIGGER_BYTES = 20
# What one task orders at a time: the phrases of so many bytes of text, or so many strings; and records that it sends at a time.
BUCKET_BYTES = 16 * 1024 * 1024
BUCKET_STRINGS = 1_000_000
SENT_AT_ONCE = 250_000

_U = np.uint64
_BYTE_CODES = np.random.default_rng(23).integers(0, 2**63, 256, dtype=np.uint64) * _U(2) + _U(1)
_BASE = 0x9E3779B97F4A7C15
_UNBASE = pow(_BASE, -1, 1 << 64)
_PLACE_BITS = 28

# `turn` counts the strings that hold the bytes before the trigger, `before` and `after` are short hashes of the bytes beside it.
_PHRASE = np.dtype([("trigger", "<u4"), ("phrase", "<u8"), ("doc", "<u4"), ("begin", "<u4"), ("more", "u1"), ("turn", "u1"), ("before", "<u2"), ("after", "<u2")])
_PHRASE_BITS = _U((1 << 48) - 1)
_STRING = np.dtype([("phrase", "<u8"), ("doc", "<u4"), ("begin", "<u4")])
_SPANS = "doc_id long, begin int, end int, open boolean"
_BUCKETS = "bucket int, docs binary, records binary, settled binary"
_BUCKET_ROWS = pa.schema([("bucket", pa.int32()), ("docs", pa.binary()), ("records", pa.binary()), ("settled", pa.binary())])
_SETTLED = np.dtype([("doc", "<i8"), ("begin", "<i4"), ("end", "<i4")])


class _Powers:
    """Powers of the hash base and of its inverse, kept as long as texts need."""

    def __init__(self) -> None:
        self.up = self.down = np.ones(1, _U)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            with np.errstate(over="ignore"):
                size = max(n, 2 * len(self.up))
                self.up, self.down = (np.cumprod(np.r_[_U(1), np.full(size, b, _U)]) for b in (_BASE, _UNBASE))
        return self.up, self.down


class _Hashes:
    """64-bit hashes of any substrings of one text."""

    def __init__(self, data: np.ndarray, powers: _Powers) -> None:
        up, self.down = powers.upto(len(data) + 1)
        self.sums = np.r_[_U(0), np.cumsum(_BYTE_CODES[data] * up[: len(data)])]

    def of(self, begin: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        mixed = (self.sums[end] - self.sums[begin]) * self.down[begin]
        mixed = (mixed ^ (mixed >> _U(32))) * _U(0xD6E8FEB86659FD93)
        return mixed ^ (mixed >> _U(32))


def _phrases(data: np.ndarray, width: int, powers: _Powers) -> np.ndarray:
    """The phrases of a text of `width` bytes or more, in order; `doc` is left at 0."""
    hashes, n = _Hashes(data, powers), len(data)
    pieces = hashes.of(slice(0, n - TRIGGER_BYTES + 1), slice(TRIGGER_BYTES, n + 1))
    low = _U((1 << _PLACE_BITS) - 1)
    least = pieces & ~low | np.arange(len(pieces), dtype=_U) & low
    span, reach = width - TRIGGER_BYTES + 1, 1
    while reach < span:
        step = min(reach, span - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    place = least & low
    first = np.r_[0, np.flatnonzero(place[1:] != place[:-1]) + 1]
    last = np.r_[first[1:], len(place)] - 1
    found = np.zeros(len(first), _PHRASE)
    found["trigger"] = least[first] >> _U(_PLACE_BITS) & _U(0xFFFFFFFF)
    found["phrase"] = hashes.of(first, last + width) & _PHRASE_BITS
    found["begin"], found["more"] = first, last - first

    # Strings that begin `half` bytes before the trigger or earlier hold these bytes; all others hold `rest` bytes after it.
    half = (width - TRIGGER_BYTES) // 2
    rest = width - TRIGGER_BYTES - half + 1
    # Places are kept modulo 2^_PLACE_BITS.
    trigger = first + ((place[first].astype(np.int64) - first) & int(low))
    found["turn"] = np.clip(trigger - half - first + 1, 0, last - first + 1)
    found["before"] = hashes.of(np.maximum(trigger - half, 0), trigger) & _U(0xFFFF)
    end = trigger + TRIGGER_BYTES
    found["after"] = hashes.of(end, np.minimum(end + rest, n)) & _U(0xFFFF)
    return found


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the sorted keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return new


def _first_documents(records: np.ndarray, docs: np.ndarray, *names: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The records in order of `names` and document, their doc_ids, and the least doc_id of equal ones."""
    ids = docs[records["doc"]]
    order = np.lexsort([ids, *(records[n] for n in reversed(names))])
    records, ids = records[order], ids[order]
    new = _runs(*(records[n] for n in names))
    return records, ids, ids[np.flatnonzero(new)][np.cumsum(new) - 1] if len(ids) else ids


def _settled(ids: np.ndarray, begin: np.ndarray, end: np.ndarray, overlap: int = 0) -> np.ndarray:
    """Spans joined where they overlap by `overlap` bytes or more, by document."""
    order = np.lexsort([begin, ids])
    ids, begin, end = ids[order], begin[order].astype(np.int64), end[order].astype(np.int64)
    if not len(ids):
        return np.zeros(0, _SETTLED)
    # Ends grow with begins here, as all spans of a kind move on together or lie within `width` of that.
    document = np.cumsum(_runs(ids)) - 1
    reach = np.maximum.accumulate(end + document * (1 << 40)) - document * (1 << 40)
    new = _runs(ids)
    new[1:] |= begin[1:] + overlap > reach[:-1]
    at = np.flatnonzero(new)
    found = np.zeros(len(at), _SETTLED)
    found["doc"], found["begin"], found["end"] = ids[at], begin[at], reach[np.r_[at[1:], len(ids)] - 1]
    return found


def _packed(records: np.ndarray) -> bytes:
    """The records' first bytes, then their second bytes and so on, compressed: high bytes are mostly alike."""
    planes = np.ascontiguousarray(records).view(np.uint8).reshape(len(records), records.dtype.itemsize).T.tobytes()
    return len(records).to_bytes(8, "little") + (pa.compress(planes, "zstd", asbytes=True) if planes else b"")


def _unpacked(packed: bytes, kind: np.dtype) -> np.ndarray:
    kind, n = np.dtype(kind), int.from_bytes(packed[:8], "little")
    if not n:
        return np.zeros(0, kind)
    planes = np.frombuffer(pa.decompress(packed[8:], n * kind.itemsize, "zstd"), np.uint8)
    return np.ascontiguousarray(planes.reshape(kind.itemsize, n).T).view(kind).reshape(n)


def _dealt(records: np.ndarray, docs: np.ndarray, settled: np.ndarray, buckets: int) -> pd.DataFrame:
    """One row for each bucket of the phrase hashes' or triggers' values, the settled spans spread over the rows."""
    key = (records["trigger"] if "trigger" in records.dtype.names else records["phrase"]) % buckets
    order = np.argsort(key, kind="stable")
    edges = np.searchsorted(key[order], np.arange(buckets + 1))
    rows = []
    for bucket in range(buckets):
        own, passed = records[order[edges[bucket] : edges[bucket + 1]]], settled[bucket::buckets]
        if len(own) or len(passed):
            used, own["doc"] = np.unique(own["doc"], return_inverse=True)
            rows.append((bucket, _packed(docs[used]), _packed(own), _packed(passed)))
    return pd.DataFrame(rows, columns=["bucket", "docs", "records", "settled"])


def _gathered(group: pd.DataFrame, kind: np.dtype) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    docs, records, at = [], [], 0
    for packed_docs, packed in zip(group["docs"], group["records"]):
        own = _unpacked(packed, kind)
        own["doc"] += at
        docs.append(_unpacked(packed_docs, np.int64))
        records.append(own)
        at += len(docs[-1])
    return np.concatenate(records), np.concatenate(docs), np.concatenate([_unpacked(s, _SETTLED) for s in group["settled"]])


def _spans(settled: np.ndarray, more: np.ndarray | None = None) -> pd.DataFrame:
    frames = [pd.DataFrame({"doc_id": s["doc"], "begin": s["begin"], "end": s["end"], "open": is_open}) for s, is_open in ((settled, False), (more, True)) if s is not None]
    return pd.concat(frames)


def _sent(parts: list[np.ndarray], docs: np.ndarray, width: int, buckets: int) -> pd.DataFrame:
    """The parts' phrases or strings, dealt to buckets.

    A later document of the same parts needs no other proof, so what all
    documents hold is sent once.
    """
    records = np.concatenate(parts)
    is_phrase = "trigger" in records.dtype.names
    records, ids, least = _first_documents(records, docs, *(("trigger", "phrase") if is_phrase else ("phrase",)))
    later = ids > least
    begin = records["begin"][later].astype(np.int64)
    end = begin + width + (records["more"][later] if is_phrase else 0)
    return _dealt(records[~later], docs, _settled(ids[later], begin, end), buckets)


def _dealing(read, width: int, buckets: int):
    """A function for mapInArrow that sends what `read` finds in each text of a batch, in parts of bounded size."""
    most = SENT_AT_ONCE

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        powers = _Powers()
        for batch in batches:
            docs = batch.column("doc_id").to_numpy(zero_copy_only=False).astype(np.int64)
            parts, held = [], 0
            for at, own in read(batch, powers):
                own["doc"] = at
                parts.append(own)
                held += len(own)
                if held >= most:
                    yield pa.RecordBatch.from_pandas(_sent(parts, docs, width, buckets), _BUCKET_ROWS, preserve_index=False)
                    parts, held = [], 0
            if held:
                yield pa.RecordBatch.from_pandas(_sent(parts, docs, width, buckets), _BUCKET_ROWS, preserve_index=False)

    return run


def _parse(width: int, buckets: int):
    def read(batch: pa.RecordBatch, powers: _Powers) -> Iterator[tuple[int, np.ndarray]]:
        for at, text in enumerate(batch.column("text")):
            data = np.frombuffer(text.as_buffer(), np.uint8)
            if len(data) >= width:
                yield at, _phrases(data, width, powers)

    return _dealing(read, width, buckets)


def _contested(records: np.ndarray, ids: np.ndarray, side: str) -> np.ndarray:
    """Which records share trigger and `side` with a different phrase of another document."""
    key = records["trigger"].astype(_U) << _U(16) | records[side]
    order = np.argsort(key)
    key, phrase, ids = key[order], records["phrase"][order], ids[order]
    new = _runs(key)
    at = np.flatnonzero(new)
    found = np.zeros(len(records), bool)
    if len(at):
        differ = np.minimum.reduceat(phrase, at) < np.maximum.reduceat(phrase, at)
        apart = np.minimum.reduceat(ids, at) < np.maximum.reduceat(ids, at)
        found[order] = (differ & apart)[np.cumsum(new) - 1]
    return found


def _match_phrases(width: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        records, docs, settled = _gathered(group, _PHRASE)
        records, ids, least = _first_documents(records, docs, "trigger", "phrase")
        later = ids > least
        begin = records["begin"][later].astype(np.int64)
        done = _settled(ids[later], begin, begin + records["more"][later] + width)
        records, ids = records[~later], ids[~later]
        turn, strings = records["turn"].astype(np.int64), records["more"].astype(np.int64) + 1
        before, after = np.zeros(len(ids), bool), np.zeros(len(ids), bool)
        for found, side, has in ((before, "before", turn > 0), (after, "after", turn < strings)):
            found[has] = _contested(records[has], ids[has], side)
        # From the first to the last string that may be shared.
        is_open = before | after
        begin = records["begin"] + np.where(before, 0, turn)
        end = records["begin"] + np.where(after, strings, turn) - 1 + width
        return _spans(np.concatenate([settled, done]), _settled(ids[is_open], begin[is_open], end[is_open], width - 1))

    return run


def _suffixes(width: int, buckets: int):
    def read(batch: pa.RecordBatch, powers: _Powers) -> Iterator[tuple[int, np.ndarray]]:
        for at, (text, spans) in enumerate(zip(batch.column("text"), batch.column("spans"))):
            hashes = _Hashes(np.frombuffer(text.as_buffer(), np.uint8), powers)
            begin, end = (a.to_numpy() for a in spans.values.flatten())
            begin = np.concatenate([np.arange(b, e - width + 1) for b, e in zip(begin, end)])
            own = np.zeros(len(begin), _STRING)
            own["phrase"], own["begin"] = hashes.of(begin, begin + width), begin
            yield at, own

    return _dealing(read, width, buckets)


def _match_suffixes(width: int):
    def run(group: pd.DataFrame) -> pd.DataFrame:
        records, docs, settled = _gathered(group, _STRING)
        records, ids, least = _first_documents(records, docs, "phrase")
        later = ids > least
        begin = records["begin"][later].astype(np.int64)
        return _spans(np.concatenate([settled, _settled(ids[later], begin, begin + width)]))

    return run


def _by_document(spans: DataFrame, overlap: int = 0) -> DataFrame:
    """One row for each document with its spans, joined where they overlap by `overlap` bytes or more."""
    order = Window.partitionBy("doc_id").orderBy("begin", "end")
    reach = F.max("end").over(order.rowsBetween(Window.unboundedPreceding, -1))
    apart = F.coalesce(F.col("begin") + overlap > reach, F.lit(True)).cast("int")
    run = F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    joined = spans.withColumn("apart", apart).withColumn("run", run).groupBy("doc_id", "run").agg(F.min("begin").alias("begin"), F.max("end").alias("end"))
    return joined.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def repeated_spans(spark: SparkSession, docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, spans) with the byte ranges of `docs` (doc_id, text) that earlier documents hold; they may overlap.

    A byte counts if it lies in a string of `width` bytes that also begins in
    a document with a smaller doc_id.  Documents without such bytes, without
    text or without a doc_id have no row.  Rows repeating a doc_id must repeat
    its text.
    """
    docs = docs.select("doc_id", "text").filter("doc_id is not null and text is not null")
    total = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(total // BUCKET_BYTES + 1, min(12, total // 100_000 + 1))
    parsed = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_parse(width, buckets), _BUCKETS)
    # As many partitions as buckets, so that a task's share does not grow with the corpus.
    found = staged(spark, parsed.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(_match_phrases(width), _SPANS), "phrases")
    # Spans that overlap by less have no string in common, and none lies across them.
    edges = staged(spark, _by_document(found.filter("open"), width - 1), "edges")
    n_strings = edges.select(F.explode("spans").alias("s")).agg(F.sum(F.col("s.end") - F.col("s.begin") - (width - 1))).first()[0] or 0
    buckets = max(n_strings // BUCKET_STRINGS + 1, min(12, n_strings // 100_000 + 1))
    texts = docs.join(edges, "doc_id").select(F.col("doc_id").cast("long"), "text", "spans")
    strings = texts.mapInArrow(_suffixes(width, buckets), _BUCKETS)
    more = strings.repartition(buckets, "bucket").groupBy("bucket").applyInPandas(_match_suffixes(width), _SPANS)
    return staged(spark, _by_document(found.filter("not open").unionByName(more)), "repeats")


def _removed(size: int, spans) -> np.ndarray:
    """Sorted, separate (begin, end) ranges that the spans cover."""
    if spans is None or not len(spans):
        return np.zeros((0, 2), np.int64)
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, [s["begin"] for s in spans], 1)
    np.add.at(change, [s["end"] for s in spans], -1)
    covered = np.cumsum(change) > 0
    return np.flatnonzero(np.diff(np.r_[False, covered])).reshape(-1, 2)


def _kept(data: bytes, removed: np.ndarray) -> bytes:
    edges = [0, *removed.ravel().tolist(), len(data)]
    return b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2]))


def _with_spans(spark: SparkSession, docs: DataFrame, width: int) -> DataFrame:
    return docs.join(repeated_spans(spark, docs, width), "doc_id", "left")


def repeat_report(spark: SparkSession, docs: DataFrame, width: int = WIDTH) -> DataFrame:
    """(doc_id, n_bytes, n_removed, n_spans, kept_sha256) for every row of `docs` (doc_id, text); null texts are empty."""

    def measure(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text, spans in zip(batch["doc_id"], batch["text"], batch["spans"]):
                data = (text or "").encode("utf-8", "replace")
                removed = _removed(len(data), spans)
                rows.append((doc_id, len(data), int((removed[:, 1] - removed[:, 0]).sum()), len(removed), hashlib.sha256(_kept(data, removed)).hexdigest()))
            yield pd.DataFrame(rows, columns=["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"])

    joined = _with_spans(spark, docs.select("doc_id", "text"), width)
    return joined.mapInPandas(measure, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string")


def run_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document repeats earlier documents, and a digest of the rest."""
    return repeat_report(spark, table(spark, data_dir, "documents"))


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """`docs` with repeated passages cut out of their texts and n_chars counted anew.

    Documents of which nothing but white space is left go; those that had no
    text before stay.  A character of which a part is cut goes as a whole.
    """

    @F.pandas_udf("string")
    def cut(text: pd.Series, spans: pd.Series) -> pd.Series:
        datas = [t.encode("utf-8", "replace") for t in text]
        return pd.Series([_kept(d, _removed(len(d), s)).decode("utf-8", "ignore") for d, s in zip(datas, spans)], dtype="object")

    spans = repeated_spans(spark, docs).withColumnRenamed("doc_id", "_repeats_of").withColumnRenamed("spans", "_repeats")
    joined = docs.join(spans, F.col("doc_id") == F.col("_repeats_of"), "left")
    whole = joined.filter("_repeats is null").select(*docs.columns)
    # Spark would move the filter below a deterministic function and cut every text a second time, in a worker of its own.
    once = cut.asNondeterministic()
    rest = joined.filter("_repeats is not null").withColumn("text", once("text", "_repeats")).filter(F.col("text").rlike(r"\S"))
    if "n_chars" in docs.columns:
        rest = rest.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return whole.unionByName(rest.select(*docs.columns))
