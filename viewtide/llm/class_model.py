"""Class-based n-gram language model of a corpus, and the texts' probability under it.

Words are put into classes by exchange clustering; a word's probability is
that of its class after the last word's class, times that of the word within
its class.  Every word of the training texts has a count and a class of its own.

1. Count all words of the training texts.
2. Encode every text once: ranks of the FREQUENT most frequent words, and codes of the others.
3. Cluster the CORE most frequent words by exchange, as a start.
4. In rounds over all training texts, sum the classes next to each word and move
   every word to its likeliest class, until the likelihood stops rising.  The
   frequent words' classes are sent to all tasks; the others' are a table.  Sums
   stay in tables too; only how often each class follows each is collected.
5. Score every text by the classes' transitions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.llm.common import hashed_words, in_fold, table
from viewtide.session import run_dir, staged, staged_at

FREQUENT = 60_000
CORE = 1000
CLASSES = 32
SMOOTHING = 0.5
# Rounds end when one raises the mean log likelihood of a word by less.
LEAST_GAIN = 0.001
END = np.uint64(0)
SLOT_BITS = 20

# The unit of all words that are not frequent, and the class of words that have none yet.
OTHER = FREQUENT
NONE = CLASSES
_SIDE = CLASSES + 1
_NEIGHBOURS = (FREQUENT + 1) * 2 * _SIDE
# Sums are added up in blocks of a thousand words; OTHER begins the last one, which also has the pairs of classes.
_BLOCK = 1000 * 2 * _SIDE
_LAST = FREQUENT * 2 * _SIDE
_ROWS = 1000


def _codes(text: str | None) -> np.ndarray:
    """Hashes of the text's words, A to Z lower-cased, and of one end."""
    return np.r_[hashed_words(text)[3], END].view(np.int64)


class _Vocabulary:
    """The frequent words by code, in the order of their ranks, with their counts.

    The first bits of a code name a slot, which holds the rank of one word;
    the few words whose slot another one has are looked up in a sorted list.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        self.codes, self.counts = codes, counts
        ranks = np.arange(len(codes), dtype=np.uint16)
        self.slots = np.zeros(1 << SLOT_BITS, np.uint16)
        self.slots[self._slot(codes)] = ranks
        others = ranks[self.slots[self._slot(codes)] != ranks]
        self.others = others[np.argsort(codes[others])]

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return codes.view(np.uint64) >> np.uint64(64 - SLOT_BITS)

    def units(self, codes: np.ndarray) -> np.ndarray:
        """Rank of frequent words; OTHER for the rest."""
        units = np.full(len(codes), OTHER, np.uint16)
        if not len(self.codes):
            return units
        ranks = self.slots[self._slot(codes)]
        units = np.where(self.codes[ranks] == codes, ranks, units)
        if len(self.others):
            left = np.flatnonzero(units == OTHER)
            listed = self.codes[self.others]
            at = np.minimum(np.searchsorted(listed, codes[left]), len(listed) - 1)
            found = listed[at] == codes[left]
            units[left[found]] = self.others[at[found]]
        return units


def _count_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        if len(batch):
            found, n = np.unique(np.concatenate([_codes(t) for t in batch["text"]]), return_counts=True)
            yield pd.DataFrame({"code": found, "n": n})


def exchange(bigrams: np.ndarray, classes: int = CLASSES, most_sweeps: int = 30) -> np.ndarray:
    """Class of each word from its bigram counts: words move to the class that raises the likelihood most, until none moves."""
    n = len(bigrams)
    member = np.arange(n) % classes
    one_hot = np.eye(classes)[member]
    pairs = one_hot.T @ bigrams @ one_hot

    def xlogx(x: np.ndarray) -> np.ndarray:
        return x * np.log(np.maximum(x, 1e-300))

    for _ in range(most_sweeps):
        moved = 0
        for w in range(n):
            old, self_pair = member[w], bigrams[w, w]
            right = np.bincount(member, bigrams[w], classes)
            left = np.bincount(member, bigrams[:, w], classes)
            right[old] -= self_pair
            left[old] -= self_pair
            pairs[old] -= right
            pairs[:, old] -= left
            pairs[old, old] -= self_pair
            before, after = pairs.sum(1), pairs.sum(0)
            rows = (xlogx(pairs + right) - xlogx(pairs)).sum(1)
            columns = (xlogx(pairs + left[:, None]) - xlogx(pairs)).sum(0)
            own = np.diag(pairs)
            corner = xlogx(own + right + left + self_pair) - xlogx(own + right) - xlogx(own + left) + xlogx(own)
            size = right.sum() + self_pair, left.sum() + self_pair
            gain = rows + columns + corner - xlogx(before + size[0]) + xlogx(before) - xlogx(after + size[1]) + xlogx(after)
            new = int(gain.argmax()) if gain.max() > gain[old] + 1e-9 else old
            pairs[new] += right
            pairs[:, new] += left
            pairs[new, new] += self_pair
            member[w] = new
            moved += new != old
        if not moved:
            break
    return member


def _task_sums(rows: DataFrame, cells_of: Callable[[pa.RecordBatch], list[np.ndarray]], size: int) -> DataFrame:
    """(first, width, sums): how often each task's rows give each cell below `size`, in blocks of cells of as few bytes as their sums need."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for batch in batches:
            for start in range(0, len(batch), _ROWS):
                for cells in cells_of(batch.slice(start, _ROWS)):
                    np.add.at(total, cells, 1)
        for first in range(0, size, _BLOCK):
            part = total[first : first + _BLOCK]
            if part.any():
                part = part.astype(np.min_scalar_type(part.max()))
                yield pa.RecordBatch.from_pydict({"first": [first], "width": [part.itemsize], "sums": [part.tobytes()]})

    return rows.coalesce(2 * rows.sparkSession.sparkContext.defaultParallelism).mapInArrow(run, "first long, width long, sums binary")


def _added(parts: pd.DataFrame) -> np.ndarray:
    return sum(np.frombuffer(part, f"u{width}").astype(np.int64) for width, part in zip(parts["width"], parts["sums"]))


def _core_bigrams(training: DataFrame, end: int) -> np.ndarray:
    """How often each of the CORE most frequent words follows each."""

    def cells(batch: pa.RecordBatch) -> list[np.ndarray]:
        before, units = _pairs(batch, end)
        both = (before < CORE) & (units < CORE)
        return [before[both] * CORE + units[both]]

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"first": parts["first"][:1], "sums": [_added(parts).tobytes()]})

    found = _task_sums(training.select("units"), cells, CORE * CORE).groupBy("first").applyInPandas(add, "first long, sums binary")
    total = np.zeros(CORE * CORE)
    for first, sums in found.toPandas().itertuples(index=False):
        total[first : first + _BLOCK] = np.frombuffer(sums, np.int64)
    return total.reshape(CORE, CORE)


def _joined(column: pa.Array, kind) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind)


def _pairs(batch: pa.RecordBatch, end: int) -> tuple[np.ndarray, np.ndarray]:
    """The unit before each unit, and the units.  Every text ends with an end, which also stands before the next."""
    units = _joined(batch.column("units"), np.uint16).astype(np.int64)
    return np.r_[end, units[:-1]], units


def _listed(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The row of each item of a column of lists, and the items."""
    lengths = pc.fill_null(pc.list_value_length(column), 0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(column)), lengths), column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _other_words(training: DataFrame, end: int) -> tuple[DataFrame, DataFrame]:
    """(code, near) for each word that is not frequent, near = the units before and after each of its places in 16 bits each; and (code, last) for each pair of such words."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            before, units = _pairs(batch, end)
            at = np.flatnonzero(units == OTHER)
            codes = _joined(batch.column("rare"), np.int64)
            follows = np.r_[False, np.diff(at) == 1][: len(at)]
            last = pa.array(np.r_[0, codes[:-1]][: len(at)], pa.int64(), mask=~follows)
            near = (before[at] | np.r_[units[1:], end][at] << 16).astype(np.uint32).view(np.int32)
            yield pa.RecordBatch.from_pydict({"code": codes, "near": near, "last": last})

    found = training.select("units", "rare").mapInArrow(places, "code long, near int, last long")
    return found.groupBy("code").agg(F.collect_list("near").alias("near")), found.filter("last is not null").select("code", "last")


def _likeliest(seen: np.ndarray, old: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The likeliest class of each word by the classes seen before and after it; the old one if none is better."""
    pairs = pairs + SMOOTHING
    into, out_of = np.log(pairs / pairs.sum(0)), np.log(pairs / pairs.sum(1, keepdims=True))
    gain = seen[:, 0, :CLASSES] @ into + seen[:, 1, :CLASSES] @ out_of.T
    best, rows = gain.argmax(1), np.arange(len(old))
    stay = (old != NONE) & (gain[rows, np.minimum(old, CLASSES - 1)] >= gain[rows, best] - 1e-9)
    return np.where(stay, old, best)


def _beside(words: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The row of each place of the words, and the units before and after it."""
    row, near = _listed(words.column("near"))
    return row, near & 0xFFFF, near >> 16 & 0xFFFF


def _moved(words: DataFrame, classes: np.ndarray, pairs: np.ndarray) -> DataFrame:
    """(code, class): the likeliest class of each word that is not frequent."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row, before, after = _beside(batch)
            linked_row, linked = _listed(batch.column("linked"))
            cells = np.r_[row * 2 * _SIDE + classes[before], row * 2 * _SIDE + _SIDE + classes[after], linked_row * 2 * _SIDE + linked]
            seen = np.bincount(cells, minlength=len(batch) * 2 * _SIDE).reshape(-1, 2, _SIDE)
            new = _likeliest(seen, batch.column("class").to_numpy(), pairs)
            yield pa.RecordBatch.from_pydict({"code": batch.column("code"), "class": pa.array(new, pa.int32())})

    return words.select("code", "near", "linked", "class").mapInArrow(run, "code long, class int")


def _with_links(places: DataFrame, moved: DataFrame, follows: DataFrame) -> DataFrame:
    """The words' places with their new classes and those of their neighbours that are not frequent either."""
    links = follows.select("code", F.col("last").alias("other"), F.lit(0).alias("side")).unionAll(
        follows.select(F.col("last").alias("code"), F.col("code").alias("other"), F.lit(_SIDE).alias("side"))
    )
    others = moved.select(F.col("code").alias("other"), "class")
    linked = links.join(others, "other").groupBy("code").agg(F.collect_list(F.col("side") + F.col("class")).alias("linked"))
    # Spark takes long to hand many null lists to Python; empty ones are quick.
    return places.join(moved, "code").join(linked, "code", "left").withColumn("linked", F.coalesce("linked", F.array().cast("array<int>")))


def _neighbours(spark: SparkSession, training: DataFrame, end: int, classes: np.ndarray, words: DataFrame | None) -> tuple[DataFrame, np.ndarray]:
    """The classes seen beside the frequent words, in blocks (first, sums), and how often each class follows each.

    Without `words`, those that are not frequent have no class yet and count for nothing.
    """

    def in_texts(batch: pa.RecordBatch) -> list[np.ndarray]:
        before, units = _pairs(batch, end)
        return [units * 2 * _SIDE + classes[before], before * 2 * _SIDE + _SIDE + classes[units]]

    def beside_others(batch: pa.RecordBatch) -> list[np.ndarray]:
        own = batch.column("class").to_numpy().astype(np.int64)
        row, before, after = _beside(batch)
        linked_row, linked = _listed(batch.column("linked"))
        led = linked < _SIDE
        pairs = np.r_[classes[before] * _SIDE + own[row], linked[led] * _SIDE + own[linked_row[led]]]
        return [before * 2 * _SIDE + _SIDE + own[row], after * 2 * _SIDE + own[row], _NEIGHBOURS + pairs]

    def add(parts: pd.DataFrame) -> pd.DataFrame:
        first, total = int(parts["first"].iloc[0]), _added(parts)
        if first == _LAST:
            pairs = total[2 * _SIDE :].reshape(_SIDE, _SIDE)[:CLASSES, :CLASSES]
        else:
            seen = total.reshape(-1, 2, _SIDE)[:, 0, :CLASSES]
            own = classes[first // (2 * _SIDE) :][: len(seen)]
            pairs = np.stack([seen[own == c].sum(0) for c in range(CLASSES)], axis=1)
        return pd.DataFrame({"first": [first], "sums": [total.tobytes()], "pairs": [pairs.tobytes()]})

    size = _NEIGHBOURS + _SIDE * _SIDE
    sums = _task_sums(training.select("units"), in_texts, size)
    if words is not None:
        sums = sums.unionAll(_task_sums(words.select("near", "linked", "class"), beside_others, size))
    sums = staged(spark, sums.groupBy("first").applyInPandas(add, "first long, sums binary, pairs binary"), "neighbours")
    pairs = np.zeros((CLASSES, CLASSES))
    for row in sums.select("pairs").collect():
        pairs += np.frombuffer(row.pairs, np.int64).reshape(CLASSES, CLASSES)
    return sums.filter(F.col("first") < _LAST).select("first", "sums"), pairs


def _moved_frequent(sums: DataFrame, classes: np.ndarray, pairs: np.ndarray) -> np.ndarray:
    """The likeliest class of each frequent word; only these classes are collected."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, sums in zip(batch.column("first").to_pylist(), batch.column("sums").to_pylist()):
                seen = np.frombuffer(sums, np.int64).reshape(-1, 2, _SIDE)
                word = first // (2 * _SIDE)
                new = _likeliest(seen, classes[word : word + len(seen)], pairs)
                yield pa.RecordBatch.from_pydict({"word": [word], "classes": [new.astype(np.int64).tobytes()]})

    # Words that never occur, as a small corpus has fewer, may have any class.
    found = np.where(classes == NONE, 0, classes)
    for word, new in sums.mapInArrow(run, "word long, classes binary").collect():
        found[word : word + len(new) // 8] = np.frombuffer(new, np.int64)
    found[OTHER] = NONE
    return found


def _likelihood(pairs: np.ndarray) -> float:
    """Mean log likelihood of a word by its class, but for a part that classes do not change."""

    def xlogx(x: np.ndarray) -> float:
        return float((x * np.log(np.maximum(x, 1))).sum())

    return (xlogx(pairs) - xlogx(pairs.sum(0)) - xlogx(pairs.sum(1))) / max(pairs.sum(), 1)


def _classes(spark: SparkSession, training: DataFrame, end: int) -> tuple[np.ndarray, DataFrame, np.ndarray]:
    """The frequent words' classes, the other words with theirs, and how often each class follows each."""
    classes = np.full(FREQUENT + 1, NONE)
    classes[:CORE] = exchange(_core_bigrams(training, end))
    sums, pairs = _neighbours(spark, training, end, classes, None)
    places, follows = _other_words(training, end)
    places, follows = staged(spark, places, "word_places"), staged(spark, follows, "word_links")
    # A round's words are read until the next one is compared with it, so two folders do for all rounds.
    folders, moves = [run_dir(spark, "word_classes"), run_dir(spark, "word_classes")], run_dir(spark, "moved")
    words = places.withColumns({"class": F.lit(NONE), "linked": F.array().cast("array<int>")})
    best = None
    while True:
        moved = staged_at(spark, _moved(words, classes, pairs), moves)
        classes = _moved_frequent(sums, classes, pairs)
        folders.reverse()
        words = staged_at(spark, _with_links(places, moved, follows), folders[0])
        sums, pairs = _neighbours(spark, training, end, classes, words)
        reached = _likelihood(pairs)
        if best and reached < best[0] + LEAST_GAIN:
            return (best if reached < best[0] else (reached, classes, words, pairs))[1:]
        best = reached, classes, words, pairs


def score_texts(spark: SparkSession, docs: DataFrame, held_out) -> DataFrame:
    """Every row of `docs` (doc_id, text) with its log10 probability under a model of the rows that are not `held_out`.

    Returns doc_id, held_out, n_tokens, n_known, train_tokens, base_score (a
    unigram model with add-one smoothing), score and perplexity.  Tokens are
    the text's words and one end.  A null text is empty.  Without any training
    row all counts are 0 and scores come from the smoothing alone.
    """
    docs = docs.select("doc_id", "text", held_out.alias("held_out"))
    counts = docs.filter("not held_out").select("text").mapInPandas(_count_words, "code long, n long")
    counts = staged(spark, counts.groupBy("code").agg(F.sum("n").alias("n")), "word_counts")
    total = counts.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("tokens"), F.count(F.lit(1)).alias("words")).first()
    top = counts.orderBy(F.col("n").desc(), "code").limit(FREQUENT).toPandas()
    vocabulary = _Vocabulary(top["code"].to_numpy(np.int64), top["n"].to_numpy(np.int64))
    end = int(vocabulary.units(_codes(""))[0])

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            units, rare = [], []
            for text in batch["text"]:
                found = _codes(text)
                coded = vocabulary.units(found)
                units.append(coded.tobytes())
                rare.append(found[coded == OTHER].tobytes())
            yield pd.DataFrame({"doc_id": batch["doc_id"], "held_out": batch["held_out"], "units": units, "rare": rare})

    coded = docs.mapInPandas(encode, "doc_id long, held_out boolean, units binary, rare binary")
    coded = staged(spark, coded.select(F.monotonically_increasing_id().alias("row"), "*"), "encoded")
    training = coded.filter("not held_out")
    classes, others, pairs = _classes(spark, training, end)

    frequent = np.zeros(FREQUENT + 1)
    frequent[: len(vocabulary.counts)] = vocabulary.counts
    others = others.select("code", "class", F.size("near").alias("n"))
    by_class = others.groupBy("class").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    tokens, words = (np.bincount(classes, w, CLASSES + 1)[:CLASSES] for w in (frequent, frequent > 0))
    tokens[by_class["class"]] += by_class["n"].to_numpy(float)
    words[by_class["class"]] += by_class["words"].to_numpy(float)
    # One more word in each class stands for those never seen; they are taken to be in the likeliest class between their neighbours.
    room, steps = np.log10(tokens + words + 1), pairs + SMOOTHING
    overall = np.log10(steps.sum(0) / steps.sum()) - room
    steps = np.log10(steps / steps.sum(1, keepdims=True)) - room
    between = (np.vstack([overall, steps])[:, None] + np.vstack([np.zeros(CLASSES), steps.T])[None]).argmax(2)
    seen = np.log10(frequent + 1)
    start = 0 if end == OTHER else int(classes[end])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for packed in batch["units"]:
                units = np.frombuffer(packed, np.uint16).astype(np.int64)
                before = np.r_[end, units[:-1]]
                both = (before != OTHER) & (units != OTHER)
                rows.append((len(units), int((units != OTHER).sum()), seen[units].sum(), steps[classes[before[both]], classes[units[both]]].sum()))
            found = pd.DataFrame(rows, columns=["n_tokens", "frequent", "seen", "by_class"])
            yield pd.concat([batch[["row", "doc_id", "held_out"]].reset_index(drop=True), found], axis=1)

    def other_places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The places of words that are not frequent; their last 12 bits are the classes of frequent words before and after them plus 1, else 0."""
        for batch in batches:
            units = _joined(batch.column("units"), np.uint16)
            lengths = pc.binary_length(batch.column("units")).to_numpy() // 2
            known = np.where(units == OTHER, -1, classes[units])
            before, after = np.r_[start, known[:-1]], np.r_[known[1:], -1]
            before[np.cumsum(lengths) - lengths], after[np.cumsum(lengths) - 1] = start, -1
            at = np.flatnonzero(units == OTHER)
            rows = np.repeat(batch.column("row").to_numpy(), lengths)[at]
            places = at << 12 | before[at] + 1 << 6 | after[at] + 1
            yield pa.RecordBatch.from_pydict({"row": rows, "place": places, "code": _joined(batch.column("rare"), np.int64)})

    scored = coded.select("row", "doc_id", "held_out", "units").mapInPandas(
        score, "row long, doc_id long, held_out boolean, n_tokens long, frequent long, seen double, by_class double"
    )
    step_list, between_list = (F.array(*[F.lit(x) for x in found.ravel().tolist()]) for found in (steps, between))

    def step(first, second):
        return F.get(step_list, (first * CLASSES + second).cast("int"))

    rare = coded.select("row", "units", "rare").mapInArrow(other_places, "row long, place long, code long")
    before, after = F.shiftright("place", 6).bitwiseAND(63) - 1, F.col("place").bitwiseAND(63) - 1
    likely = F.get(between_list, ((before + 1) * (CLASSES + 1) + after + 1).cast("int"))
    rare = rare.join(others, "code", "left").select("row", "place", "n", F.coalesce("class", likely).alias("class"))
    last = F.lag("class").over(Window.partitionBy("row").orderBy("place"))
    rare = rare.withColumn("before", F.when(before < 0, last).otherwise(before))
    both_steps = step(F.col("before"), F.col("class")) + F.when(after < 0, 0.0).otherwise(step(F.col("class"), after))
    rare = rare.groupBy("row").agg(
        F.count("n").alias("rare_known"), F.sum(F.log10(F.coalesce("n", F.lit(0)) + 1)).alias("rare_seen"), F.sum(both_steps).alias("rare_steps")
    )
    known = F.col("frequent") + F.coalesce("rare_known", F.lit(0))
    counted = F.col("seen") + F.coalesce("rare_seen", F.lit(0.0))
    base = counted - F.col("n_tokens") * F.log10(F.lit(float(total.tokens + 1 * (total.words + 1))))
    result = counted + F.col("by_class") + F.coalesce("rare_steps", F.lit(0.0))
    return scored.join(rare, "row", "left").select(
        "doc_id", "held_out", "n_tokens", known.alias("n_known"), F.lit(total.tokens).cast("long").alias("train_tokens"),
        base.alias("base_score"), result.alias("score"), F.pow(F.lit(10.0), -result / F.col("n_tokens")).alias("perplexity"),
    )


def run_class_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log10 probability of every document under a class model learned from six sevenths of them."""
    return score_texts(spark, table(spark, data_dir, "documents"), in_fold(F.col("doc_id"), 7, 2))
