"""Align two tokenizers and count which of their tokens stand for each other.

Both tokenizers encode every text.  Where a token of each ends at the same
byte, the text is cut into groups; within a group every token of one is linked
with every token of the other.  How many documents link a pair of ids tells how
good a match it is.

The counts are dense vectors.  A first pass over the documents finds the pairs
that occur.  A minimal perfect hash gives each distinct pair a place of its
own; the counts are summed as vectors over these places.  A second pass aligns
the documents again and looks their pairs up, each checked against the key kept
at its place.

Neither tokenizer has a token that reaches over a single space into the next
word, so a text's tokens are those of its words, and each distinct word of a
batch is encoded once.
"""

from __future__ import annotations

import hashlib
import json
import os
import pickle
import re
from collections.abc import Iterator
from itertools import chain, islice

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from viewtide.llm.common import table
from viewtide.session import staged

BATCH_BYTES = 8_000_000
RUN_WORDS = 200
#: Distinct pairs in one shard of the perfect hash, and shards that a pass over the documents takes along (24 bytes a pair).
SHARD_PAIRS = 1 << 18
PASS_SHARDS = 16
ALIGNED = "doc_id long, n_a long, n_b long, n_groups long, n_links long, n_best long, count_sum long, groups_sha256 string"

# Pieces a byte-level vocabulary's pattern cuts a text into before merging.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_WORD_EDGE = re.compile(r"(?<=[^ ]) (?=\S)")
_WIDE_SPACE = re.compile(r" (?:\s|$)")


class Vocabulary:
    """A tokenizer's ids with the bytes that each stands for and how it is written in a list of groups."""

    def __init__(self, tokens: list[bytes], group_end: str) -> None:
        self.tokens = tokens
        self.sizes = np.array([len(t) for t in tokens])
        self.inner, self.last = (np.array([f"{i}{end}" for i in range(len(tokens))], object) for end in (",", group_end))


class ByteLevel(Vocabulary):
    """Byte-level BPE from a `tokenizers` file."""

    def __init__(self, path: str) -> None:
        import tiktoken

        with open(path, encoding="utf-8") as file:
            read = json.load(file)
        special = {t["id"] for t in read["added_tokens"]}
        # Printable bytes stand for themselves, the others for the characters from 256 on, in order.
        plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
        others = [b for b in range(256) if b not in plain]
        spelt = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
        ranks = {bytes(spelt[c] for c in token): i for token, i in read["model"]["vocab"].items() if i not in special}
        self.encoding = tiktoken.Encoding("byte level", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        known = {i: token for token, i in ranks.items()}
        super().__init__([known.get(i, b"") for i in range(max(known) + 1)], "|")

    def encode(self, text: str) -> list[int]:
        """The ids of a space and the text."""
        return self.encoding.encode_ordinary(" " + text)


class Pieces(Vocabulary):
    """BPE with byte fallback from a `sentencepiece` file."""

    def __init__(self, path: str) -> None:
        import sentencepiece

        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        names = [self.model.id_to_piece(i) for i in range(self.model.get_piece_size())]
        super().__init__([bytes([int(n[3:5], 16)]) if self.model.is_byte(i) else n.replace("▁", " ").encode() for i, n in enumerate(names)], ";")

    def encode(self, text: str) -> list[int]:
        """The ids of a space, which the model itself puts first, and the text."""
        return self.model.encode(text)


def open_tokenizers(folder: str | None = None) -> tuple[ByteLevel, Pieces]:
    folder = folder or os.environ["TOKENIZER_DIR"]
    return ByteLevel(os.path.join(folder, "byte_bpe_50k.json")), Pieces(os.path.join(folder, "piece_bpe_32k.model"))


def _within(counts: np.ndarray) -> np.ndarray:
    """0, 1, .. for each of the counts in turn."""
    return np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)


def _encoded(words: list[str], tokenizer: Vocabulary) -> np.ndarray | None:
    """The ids of the words, each with a space before it; None if they do not spell the words."""
    ids = tokenizer.encode(" ".join(words))
    if b"".join([tokenizer.tokens[i] for i in ids]) != (" " + " ".join(words)).encode("utf-8", "replace"):
        return None
    return np.array(ids, np.int64)


class Words:
    """Distinct words with the tokens, groups and links of each.

    Words that begin with white space or end with a space stood at an end of
    their text; they are encoded alone, the others some hundred at a time.  `pair` and
    `pair_word` list the links: the pair's code and its word's place.
    """

    def __init__(self, words: list[str], a: Vocabulary, b: Vocabulary) -> None:
        alone = [i for i, w in enumerate(words) if not w or w[0].isspace() or w[-1] == " " or "▁" in w]
        kept = set(alone)
        together = [i for i in range(len(words)) if i not in kept]
        runs = [[i] for i in alone] + [together[i : i + RUN_WORDS] for i in range(0, len(together), RUN_WORDS)]
        self.sound, order, coded = np.zeros(len(words), bool), [], []
        while runs:
            run = runs.pop()
            said = [words[i] for i in run]
            both = _encoded(said, a), _encoded(said, b)
            if both[0] is not None and both[1] is not None:
                self.sound[run] = True
                order += run
                coded.append(both)
            elif len(run) > 1:
                runs += [run[: len(run) // 2], run[len(run) // 2 :]]
        ids_a, ids_b = (np.concatenate([np.empty(0, np.int64), *(c[k] for c in coded)]) for k in (0, 1))
        ends_a, ends_b = np.cumsum(a.sizes[ids_a]), np.cumsum(b.sizes[ids_b])
        word_ends = np.cumsum([1 + len(words[i].encode("utf-8", "replace")) for i in order])
        # Words from here on by their place in `order`.
        word_a, word_b = np.searchsorted(word_ends, ends_a), np.searchsorted(word_ends, ends_b)
        cuts = np.intersect1d(ends_a, ends_b, assume_unique=True)
        group_a, group_b = np.searchsorted(cuts, ends_a), np.searchsorted(cuts, ends_b)
        in_a, in_b = np.bincount(group_a, minlength=len(cuts)), np.bincount(group_b, minlength=len(cuts))
        times = in_b[group_a]
        self.pair = np.repeat(ids_a, times) * len(b.tokens) + ids_b[np.repeat((np.cumsum(in_b) - in_b)[group_a], times) + _within(times)]
        place = np.array(order, np.int64)
        self.pair_word = place[np.repeat(word_a, times)]
        self.n_a, self.n_b, self.n_groups, self.n_links = (
            np.bincount(at, minlength=len(words)) for at in (place[word_a], place[word_b], place[np.searchsorted(word_ends, cuts)], self.pair_word)
        )
        self._spelt = order, a, b, ids_a, ids_b, group_a, group_b, in_a, in_b

    def spelt(self) -> np.ndarray:
        """Each word's groups as `a1,a2|b1;a3|b2;`."""
        order, a, b, ids_a, ids_b, group_a, group_b, in_a, in_b = self._spelt
        parts = np.empty(len(ids_a) + len(ids_b), object)
        for kind, ids, group, before in ((a, ids_a, group_a, np.cumsum(in_b) - in_b), (b, ids_b, group_b, np.cumsum(in_a))):
            parts[np.arange(len(ids)) + before[group]] = np.where(np.r_[group[1:] != group[:-1], True][: len(ids)], kind.last[ids], kind.inner[ids])
        left = iter(parts.tolist())
        out = np.full(len(self.n_a), "", object)
        for i, n in zip(order, (self.n_a + self.n_b)[order].tolist() if order else []):
            out[i] = "".join(islice(left, n))
        return out


def _slices(texts: pd.Series) -> Iterator[slice]:
    """Runs of rows with about BATCH_BYTES of text each."""
    size = np.cumsum([len(t or "") for t in texts])
    begin = 0
    while begin < len(texts):
        end = max(begin + 1, int(np.searchsorted(size, (size[begin - 1] if begin else 0) + BATCH_BYTES)))
        yield slice(begin, end)
        begin = end


def _dealt(texts: pd.Series, a, b) -> tuple[Words, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' distinct words, each text's words by their places in them, where each text's begin, and how many it has.

    Texts that are null or empty, or hold a word that the tokenizers do not give back, have no words.
    """
    split = [(_WORD_EDGE.split(t) if t[0] == " " or _WIDE_SPACE.search(t) else t.split(" ")) if t else [] for t in texts]
    n = np.fromiter(map(len, split), np.int64, len(split))
    seen = dict.fromkeys(chain.from_iterable(split))
    seen = dict(zip(seen, range(len(seen))))
    places = np.fromiter(map(seen.__getitem__, chain.from_iterable(split)), np.int64, n.sum())
    del split
    words = Words(list(seen), a, b)
    doc = np.repeat(np.arange(len(n)), n)
    broken = np.bincount(doc[~words.sound[places]], minlength=len(n)) > 0
    places, n = places[~broken[doc]], np.where(broken, 0, n)
    return words, places, np.cumsum(n) - n, n


def linked_pairs(texts: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """(pair, docs): pairs of ids and how many texts link them, summed within a task only."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        a, b = open_tokenizers(tokenizer_dir)
        held = pd.Series(dtype=np.int64)
        for batch in batches:
            for rows in _slices(batch["text"]):
                words, places, _, n = _dealt(batch["text"].iloc[rows], a, b)
                order = np.argsort(words.pair_word, kind="stable")
                pairs, first = words.pair[order], np.cumsum(words.n_links) - words.n_links
                # Each document's words once, then their pairs once.
                key = np.unique(np.repeat(np.arange(len(n)), n) * len(first) + places)
                doc, word = key // max(len(first), 1), key % max(len(first), 1)
                times = words.n_links[word]
                linked = pairs[np.repeat(first[word], times) + _within(times)]
                linked = np.unique(linked * len(n) + np.repeat(doc, times)) // len(n)
                found, docs = np.unique(linked, return_counts=True)
                held = held.add(pd.Series(docs, found), fill_value=0)
                if len(held) > 2_000_000:
                    yield pd.DataFrame({"pair": held.index, "docs": held.to_numpy(np.int64)})
                    held = held.iloc[:0]
        yield pd.DataFrame({"pair": held.index.astype(np.int64), "docs": held.to_numpy(np.int64)})

    return texts.select("text").mapInPandas(run, "pair long, docs long")


def _mixed(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of whole numbers, another for each seed."""
    h = (keys.astype(np.uint64) + np.uint64(seed + 1)) * np.uint64(0x9E3779B97F4A7C15)
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


class PerfectHash:
    """Gives each of n known keys a place of its own from 0 to n - 1.

    Keys alone in their cell of a bit array take the cell's rank; the others go
    on to the next array.
    """

    def __init__(self, keys: np.ndarray) -> None:
        self.bits: list[np.ndarray] = []
        self.ranks: list[np.ndarray] = []
        self.size = len(keys)
        before = 0
        while len(keys):
            cells = 64 * (len(keys) // 48 + 1)
            cell = _mixed(keys, len(self.bits)) % np.uint64(cells)
            alone = np.bincount(cell.astype(np.int64), minlength=cells) == 1
            self.bits.append(np.packbits(alone, bitorder="little").view(np.uint64))
            counts = np.bitwise_count(self.bits[-1]).astype(np.int64)
            self.ranks.append(before + np.cumsum(counts) - counts)
            before += int(counts.sum())
            keys = keys[~alone[cell.astype(np.int64)]]

    def places(self, keys: np.ndarray) -> np.ndarray:
        """The keys' places; any place or -1 for keys that are not known."""
        out, left = np.full(len(keys), -1), np.arange(len(keys))
        for level, (bits, ranks) in enumerate(zip(self.bits, self.ranks)):
            cell = _mixed(keys[left], level) % np.uint64(64 * len(bits))
            at, bit = (cell >> np.uint64(6)).astype(np.int64), cell & np.uint64(63)
            hit = (bits[at] >> bit) & np.uint64(1) == 1
            below = np.bitwise_count(bits[at] & ((np.uint64(1) << bit) - np.uint64(1)))
            out[left[hit]] = (ranks[at] + below)[hit]
            left = left[~hit]
        return out


def _shard(pairs: np.ndarray, shards: int) -> np.ndarray:
    return (_mixed(pairs, 1000) % np.uint64(shards)).astype(np.int64)


class PairCounts:
    """Counts of pairs, shard by shard: a perfect hash, the key at each place and its count."""

    def __init__(self, shards: int, held: dict[int, tuple[PerfectHash, np.ndarray, np.ndarray]]) -> None:
        self.shards, self.held = shards, held

    def look_up(self, pairs: np.ndarray) -> np.ndarray:
        """Each pair's count, 0 for pairs that are not here."""
        out, shard = np.zeros(len(pairs), np.int64), _shard(pairs, self.shards)
        for s, (hashed, keys, counts) in self.held.items():
            mine = np.flatnonzero(shard == s)
            place = hashed.places(pairs[mine])
            known = (place >= 0) & (keys[place] == pairs[mine])
            out[mine[known]] = counts[place[known]]
        return out


def count_pairs(partial: DataFrame) -> tuple[int, DataFrame]:
    """The number of shards, and (shard, keys, counts): vectors by the places that the shard's perfect hash gives.

    `partial` (pair, docs) may hold a pair many times.
    """
    spark = partial.sparkSession
    distinct = staged(spark, partial.select("pair").distinct(), "distinct_pairs")
    n = distinct.count()
    shards = n // SHARD_PAIRS + 1

    def placed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch.assign(shard=_shard(batch["pair"].to_numpy(), shards))

    def keys_in_place(rows: pd.DataFrame) -> pd.DataFrame:
        pairs = rows["pair"].to_numpy()
        hashed, keys = PerfectHash(pairs), np.empty_like(pairs)
        keys[hashed.places(pairs)] = pairs
        return pd.DataFrame({"shard": rows["shard"].iloc[:1], "hash": [pickle.dumps(hashed)], "keys": [keys.tobytes()]})

    by_shard = distinct.mapInPandas(placed, "pair long, shard long").groupBy("shard")
    keys = staged(spark, by_shard.applyInPandas(keys_in_place, "shard long, hash binary, keys binary"), "pair_keys")

    def vectors(hashes: dict[int, bytes]):
        sent = spark.sparkContext.broadcast(hashes)

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            known = {s: pickle.loads(h) for s, h in sent.value.items()}
            sums = {s: np.zeros(h.size, np.int64) for s, h in known.items()}
            for batch in batches:
                pairs, docs = batch["pair"].to_numpy(), batch["docs"].to_numpy()
                shard = _shard(pairs, shards)
                for s, hashed in known.items():
                    mine = shard == s
                    np.add.at(sums[s], hashed.places(pairs[mine]), docs[mine])
            lane = int.from_bytes(os.urandom(4), "little")
            yield pd.DataFrame({"shard": list(sums), "lane": lane, "counts": [v.tobytes() for v in sums.values()]})

        return run

    def added(rows: pd.DataFrame) -> pd.DataFrame:
        total = sum(np.frombuffer(c, np.int64) for c in rows["counts"])
        return rows.iloc[:1].assign(counts=[total.tobytes()])

    # As many vectors as the partial counts would fill: more would mostly hold zeros.
    leaves = partial.count() // max(n, 1) + 1
    schema, total = "shard long, lane long, counts binary", None
    for begin in range(0, shards, PASS_SHARDS):
        hashes = {r.shard: bytes(r.hash) for r in keys.filter(F.col("shard").between(begin, begin + PASS_SHARDS - 1)).select("shard", "hash").collect()}
        sums = partial.coalesce(leaves).mapInPandas(vectors(hashes), schema)
        branches = sums.withColumn("lane", F.col("lane") % max(1, int(leaves**0.5))).groupBy("shard", "lane").applyInPandas(added, schema)
        sums = branches.groupBy("shard").applyInPandas(added, schema)
        total = sums if total is None else total.unionByName(sums)
    return shards, staged(spark, keys.join(total.select("shard", "counts"), "shard"), "pair_counts")


def highest_counts(counted: DataFrame, n_b: int) -> dict[int, int]:
    """For each id of the first tokenizer, of which there are as many as its vocabulary has, the highest count of its pairs."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for keys, counts in zip(batch["keys"], batch["counts"]):
                best = pd.Series(np.frombuffer(counts, np.int64)).groupby(np.frombuffer(keys, np.int64) // n_b).max()
                yield pd.DataFrame({"a": best.index, "best": best.to_numpy()})

    return {r.a: r.best for r in counted.mapInPandas(run, "a long, best long").groupBy("a").agg(F.max("best").alias("best")).collect()}


def align_tokenizers(spark: SparkSession, docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """One row per row of `docs` (doc_id, text) with the columns of ALIGNED.

    `n_links` counts the linked occurrences, `count_sum` adds up their pairs'
    counts, and `n_best` are those whose pair no other pair of the same first
    id beats.  `groups_sha256` is the digest of the groups as `a1,a2|b1;a3|b2`.
    Null and empty texts, and texts that either tokenizer does not give back
    byte for byte, have no tokens: zeros and an empty digest.  Repeated rows
    are documents of their own, with or without a doc_id.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    partial = staged(spark, linked_pairs(rows, tokenizer_dir), "linked_pairs")
    shards, counted = count_pairs(partial)
    n_b = len(open_tokenizers(tokenizer_dir)[1].tokens)
    highest = highest_counts(counted, n_b)
    best_of = np.zeros(max(highest, default=0) + 1, np.int64)
    best_of[list(highest)] = list(highest.values())

    def look_up(table: PairCounts, first: bool):
        sent = spark.sparkContext.broadcast((table, best_of))

        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            a, b = open_tokenizers(tokenizer_dir)
            counts, best = sent.value
            for batch in batches:
                for part in _slices(batch["text"]):
                    rows = batch.iloc[part]
                    words, places, begin, n = _dealt(rows["text"], a, b)
                    doc, size = np.repeat(np.arange(len(n)), n), len(words.n_a)
                    found, back = np.unique(words.pair, return_inverse=True)
                    count = counts.look_up(found)
                    is_best = (count > 0) & (count == best[found // n_b])

                    def total(per_word: np.ndarray) -> np.ndarray:
                        sums = np.r_[0, np.cumsum(per_word[places])]
                        return sums[begin + n] - sums[begin]

                    def linked(per_pair: np.ndarray) -> np.ndarray:
                        sums = np.zeros(size, np.int64)
                        np.add.at(sums, words.pair_word, per_pair[back])
                        return total(sums)

                    out = {"n_best": linked(is_best.astype(np.int64)), "count_sum": linked(count)}
                    if first:
                        spelt = words.spelt()[places]
                        digests = [hashlib.sha256("".join(spelt[i : i + k])[:-1].encode()).hexdigest() if k else "" for i, k in zip(begin, n)]
                        out |= {"n_a": total(words.n_a), "n_b": total(words.n_b), "n_groups": total(words.n_groups), "n_links": total(words.n_links), "groups_sha256": digests}
                    else:
                        out = {c: rows[c].to_numpy() + v for c, v in out.items()}
                    yield rows.assign(**out)

        return run

    size = PASS_SHARDS
    for begin in range(0, shards, size):
        if begin:
            rows = staged(spark, rows, "aligned")
        held = counted.filter(F.col("shard").between(begin, begin + size - 1)).toLocalIterator()
        known = PairCounts(shards, {r["shard"]: (pickle.loads(r["hash"]), np.frombuffer(r["keys"], np.int64), np.frombuffer(r["counts"], np.int64)) for r in held})
        rows = rows.mapInPandas(look_up(known, begin == 0), f"{ALIGNED}, text string")
    return rows.select(*(c.split()[0] for c in ALIGNED.split(", ")))


def run_token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the byte-level and the piece tokenizer's tokens match in every document."""
    return align_tokenizers(spark, table(spark, data_dir, "documents"))
