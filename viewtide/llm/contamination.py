"""Find benchmark passages in documents through a positional inverted index.

Benchmark texts are cut into windows of consecutive words.  The corpus is
indexed for the two rarest words of every window: a posting is (word,
document, position).  Each window joins the list of its rarest word with the
list of its next rarest, both shifted to where the window would begin; what
lies in both lists is a candidate, whose remaining words are compared at their
places in the document.  Common words are never looked up in long lists.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.llm.common import lower_ascii, table
from viewtide.session import broadcast_below, staged

WINDOW_WORDS = 13
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
LEAST_PERCENT = 5
BROADCAST_ROWS = 1_000_000


def words_of(text: Column) -> Column:
    """Words of a text with A to Z lower-cased: runs of letters, digits and all non-ASCII characters."""
    return F.array_remove(F.split(F.coalesce(lower_ascii(text), F.lit("")), BETWEEN_WORDS), "")


def benchmark_windows(benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(item_id, words) for each run of `width` words; an item with fewer words, but not none, is one window."""
    words = benchmark.select("item_id", words_of(F.col("text")).alias("all")).filter("size(all) > 0")
    starts = F.sequence(F.lit(1), F.greatest(F.lit(1), F.size("all") - width + 1))
    return words.select("item_id", "all", F.explode(starts).alias("start")).select(
        "item_id", F.slice("all", F.col("start"), F.lit(width)).alias("words")
    ).distinct()


def benchmark_matches(spark: SparkSession, docs: DataFrame, windows: DataFrame, slack: int = 0) -> DataFrame:
    """(doc_id, window, begin, exact) for each place where a document holds a window of `windows` (window, words).

    begin counts words from 0.  With `slack` over 0, places also count where
    the window's two rarest words stand up to `slack` words nearer or farther
    than in the window; these have exact false unless the phrase itself is there.
    """
    terms = windows.select("window", F.posexplode("words").alias("offset", "word"))
    vocabulary = staged(spark, terms.select("word").distinct(), "vocabulary")
    size = vocabulary.count()
    tokens = docs.select(F.explode(words_of(F.col("text"))).alias("word"))
    listed = tokens.join(broadcast_below(vocabulary, size, BROADCAST_ROWS), "word").groupBy("word").agg(F.count(F.lit(1)).alias("listed"))
    listed = staged(spark, listed, "listed")

    rarest = Window.partitionBy("window").orderBy("listed", "word", "offset")
    ranked = terms.join(listed, "word").withColumn("rank", F.row_number().over(rarest))
    whole = ranked.groupBy("window").agg(F.count(F.lit(1)).alias("found"))
    sizes = windows.select("window", F.size("words").alias("length"))
    possible = whole.join(sizes, "window").filter("found = length").select("window")
    keys = staged(spark, ranked.filter("rank <= 2").join(possible, "window").select("window", "word", "offset", "rank"), "keys")

    wanted = keys.select("word").distinct()
    placed = docs.select("doc_id", F.posexplode(words_of(F.col("text"))).alias("position", "word"))
    postings = staged(spark, placed.join(broadcast_below(wanted, size, BROADCAST_ROWS), "word"), "postings")

    def shifted(rank: int, name: str) -> DataFrame:
        listed = keys.filter(F.col("rank") == rank).join(postings, "word")
        return listed.select("window", "doc_id", (F.col("position") - F.col("offset")).alias(name))

    first, second = shifted(1, "begin"), shifted(2, "second")
    if slack:
        near = first.join(second, ["window", "doc_id"]).filter(F.abs(F.col("begin") - F.col("second")) <= slack).drop("second")
    else:
        near = first.join(second.withColumnRenamed("second", "begin"), ["window", "doc_id", "begin"])
    alone = first.join(sizes.filter("length = 1"), "window", "left_semi")
    near = near.unionByName(alone).distinct()

    places = near.join(windows, "window").groupBy("doc_id").agg(F.collect_list(F.struct("window", "begin", "words")).alias("places"))
    places = staged(spark, places, "candidates")
    texts = docs.join(broadcast_below(places.select("doc_id"), places.count(), BROADCAST_ROWS), "doc_id", "left_semi")
    texts = texts.select("doc_id", words_of(F.col("text")).alias("all"))

    def exact(place: Column) -> Column:
        there = F.slice("all", F.greatest(place["begin"], F.lit(0)) + 1, F.size(place["words"]))
        return F.struct(place["window"].alias("window"), place["begin"].alias("begin"), ((place["begin"] >= 0) & (there == place["words"])).alias("exact"))

    judged = texts.join(places, "doc_id").select("doc_id", F.transform("places", exact).alias("places"))
    kept = F.filter("places", lambda p: p["exact"]) if not slack else F.col("places")
    return judged.select("doc_id", F.inline(kept)).distinct()


def _covered(spans: Column) -> Column:
    """Number of places covered by sorted (begin, end) spans, overlaps counted once."""
    start = F.struct(F.lit(0).alias("hit"), F.lit(0).alias("reach"))

    def add(sum_: Column, span: Column) -> Column:
        new = F.greatest(F.lit(0), span["end"] - F.greatest(span["begin"], sum_["reach"]))
        return F.struct((sum_["hit"] + new).alias("hit"), F.greatest(sum_["reach"], span["end"]).alias("reach"))

    return F.aggregate(spans, start, add, lambda sum_: sum_["hit"])


def contamination(spark: SparkSession, docs: DataFrame, benchmark: DataFrame, width: int = WINDOW_WORDS) -> DataFrame:
    """(doc_id, n_words, n_hit, n_items, items, contaminated) for every row of `docs` (doc_id, text).

    n_hit counts the document's words inside any occurrence of a benchmark
    window; `items` are the benchmark items with such windows, sorted as
    strings.  A document is contaminated if at least LEAST_PERCENT % of its
    words are hit.  Null and empty texts have no words; benchmark items
    without words match nothing; rows without a doc_id are counted but not
    searched.  Rows repeating a doc_id get one common result.
    """
    docs = docs.select("doc_id", "text")
    named = staged(spark, benchmark_windows(benchmark.select("item_id", "text"), width).withColumn("window", F.sha2(F.concat_ws(" ", "words"), 256)), "windows")
    windows = named.select("window", "words").distinct()
    matches = staged(spark, benchmark_matches(spark, docs, windows), "matches")
    ends = matches.join(windows.select("window", F.size("words").alias("length")), "window")
    spans = ends.groupBy("doc_id").agg(F.sort_array(F.collect_set(F.struct("begin", (F.col("begin") + F.col("length")).alias("end")))).alias("spans"))
    items = matches.join(named.select("window", "item_id"), "window").select("doc_id", F.col("item_id").cast("string").alias("item")).distinct()
    items = items.groupBy("doc_id").agg(F.sort_array(F.collect_list("item")).alias("items"))
    found = spans.select("doc_id", _covered(F.col("spans")).alias("hit")).join(items, "doc_id", "left")
    counted = docs.select("doc_id", F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    hit = F.coalesce("hit", F.lit(0)).cast("long")
    names = F.coalesce("items", F.array().cast("array<string>"))
    return counted.join(found, "doc_id", "left").select(
        "doc_id", "n_words", hit.alias("n_hit"), F.size(names).cast("long").alias("n_items"), names.alias("items"),
        ((hit > 0) & (hit * 100 >= F.col("n_words") * LEAST_PERCENT)).alias("contaminated"),
    )


def run_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of every document is benchmark text, and a digest of the items found."""
    found = contamination(spark, table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", "n_items", F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), "contaminated")


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not contaminated by the benchmark table; rows without a doc_id stay."""
    found = contamination(spark, docs, table(spark, data_dir, "benchmark"))
    bad = staged(spark, found.filter("contaminated").select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_below(bad, bad.count(), BROADCAST_ROWS), "doc_id", "left_anti").select(*docs.columns)
