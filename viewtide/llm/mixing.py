"""Mix document sources to target weights in equal-token blocks.

The word budget is cut into equal blocks.  Sainte-Laguë apportionment gives
every source its integer number of blocks by highest quotients, and then each
source's blocks to its shards the same way.  A shard lays its documents end to
end in a seeded order and takes its quota of blocks from a seeded start,
around and around, so reruns agree and a share of 2.4 passes takes every word
two or three times.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.llm.common import table
from viewtide.session import staged

WORD = r"[^\x20\x09-\x0D]+"
BLOCK_WORDS = 16
SHARD_WORDS = 2_000_000
MOST_PASSES = 3


def sainte_lague(parties: DataFrame, group: Sequence[str], votes: str, seats: str, tie: Sequence[str]) -> DataFrame:
    """`parties` with a `quota` column: the seats of each group, given out by the highest quotients votes / (2 k + 1).

    `seats` is the same for all parties of a group.  Equal quotients go in the
    order of `tie`.  Only the quotients near the last seat are ranked, at most
    two for each party; all above them win for certain.
    """
    whole = Window.partitionBy(*group)
    n, total = F.count(F.lit(1)).over(whole), F.sum(votes).over(whole)
    sure_from = F.when(2 * F.col(seats) > n, total / (2 * F.col(seats) - n))
    open_from = total / (2 * F.col(seats) + n)

    def above(quotient: Column) -> Column:
        return F.floor((F.col(votes) / quotient + 1) / 2)

    ranged = parties.withColumn("_sure", F.when(total > 0, F.coalesce(above(sure_from), F.lit(0))).otherwise(0).cast("long"))
    ranged = ranged.withColumn("_open", F.when(total > 0, above(open_from)).otherwise(0).cast("long"))
    ranged = ranged.withColumn("_left", F.col(seats) - F.sum("_sure").over(whole))
    tries = ranged.withColumn("_k", F.explode_outer(F.when(F.col("_open") > F.col("_sure"), F.sequence("_sure", F.col("_open") - 1))))
    order = Window.partitionBy(*group).orderBy((F.col(votes) / (2 * F.col("_k") + 1)).desc_nulls_last(), *tie, "_k")
    won = tries.withColumn("_won", (F.col("_k").isNotNull() & (F.row_number().over(order) <= F.col("_left"))).cast("long"))
    return won.groupBy(*parties.columns).agg((F.first("_sure") + F.sum("_won")).alias("quota"))


def weights_in_turn(sizes: DataFrame, weights: Sequence[float]) -> DataFrame:
    """`sizes` with a `weight` for each source: the given weights in turn, by the source's code points, null last."""
    place = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(F.col("source").asc_nulls_last())) - 1
    given = F.array(*[F.lit(float(w)) for w in weights])
    return sizes.withColumn("weight", F.get(given, place % len(weights)))


def source_targets(weighted: DataFrame) -> DataFrame:
    """(source, source_size, weight) with `target`: the words the mix wants from each source.

    The targets share the size of all sources by weight.  None is above
    MOST_PASSES times its source's size; what a source cannot take is shared
    again by weight among the others.
    """
    everything = Window.partitionBy(F.lit(0))
    fullest = everything.orderBy("ratio", F.col("source").asc_nulls_last())
    before = fullest.rowsBetween(Window.unboundedPreceding, -1)
    row = weighted.withColumn("most", F.col("source_size") * float(MOST_PASSES)).withColumn("ratio", F.col("most") / F.col("weight"))
    total = F.sum("source_size").over(everything)

    def used(name: str) -> Column:
        return F.coalesce(F.sum(name).over(before), F.lit(0.0))

    row = row.withColumn("full", F.col("ratio") < F.try_divide(total - used("most"), F.sum("weight").over(everything) - used("weight")))
    full = F.col("full")
    left = F.sum("source_size").over(everything) - F.sum(F.when(full, F.col("most")).otherwise(0.0)).over(everything)
    open_weight = F.sum(F.when(full, 0.0).otherwise(F.col("weight"))).over(everything)
    share = F.when(full, F.col("most")).otherwise(F.least("most", F.try_divide(left * F.col("weight"), open_weight)))
    return row.withColumn("target", share).select("source", "source_size", "weight", "target")


def mix(sized: DataFrame, weights: Sequence[float] = (5, 2, 1), seed: int = 17, block_words: int = BLOCK_WORDS) -> DataFrame:
    """Every row of `sized` (doc_id, source, size; more columns stay inside `row`) with what the mix takes of it.

    Returns doc_id, source, size, source_size, target, taken, and `row` if
    given.  taken counts words, repeats included, and is at most MOST_PASSES
    times size.  Rows with a null source form a source; a null size counts as
    0; rows without a doc_id or repeating one are mixed like all others.
    """
    sized = sized.withColumn("size", F.coalesce("size", F.lit(0)).cast("long"))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(weights_in_turn(sources, weights))
    blocks = F.ceil(F.sum("source_size").over(Window.partitionBy(F.lit(0))) / block_words)
    quotas = sainte_lague(targets.withColumn("blocks", blocks), [], "target", "blocks", ["source"])
    quotas = quotas.select(
        F.col("source").alias("of"), "source_size", "target", F.col("quota").alias("source_blocks"),
        F.ceil((F.col("source_size") + 1) / SHARD_WORDS).alias("shards"),
    )
    key = F.xxhash64(F.lit(seed), "doc_id", "size")
    placed = sized.join(quotas, F.col("source").eqNullSafe(F.col("of"))).withColumn("key", key).withColumn("shard", F.pmod("key", "shards"))
    shards = placed.groupBy("of", "shard", "source_blocks").agg(F.sum("size").cast("double").alias("words"))
    shards = sainte_lague(shards, ["of"], "words", "source_blocks", ["shard"])
    shards = shards.select(F.col("of").alias("shard_of"), F.col("shard").alias("at"), "words", "quota")
    laid = Window.partitionBy("of", "shard").orderBy("key", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = placed.withColumn("end", F.sum("size").over(laid)).withColumn("begin", F.col("end") - F.col("size"))
    placed = placed.join(shards, F.col("of").eqNullSafe(F.col("shard_of")) & (F.col("shard") == F.col("at")))
    in_shard = F.greatest(F.ceil(F.col("words") / block_words), F.lit(1))
    quota = F.least("quota", in_shard * MOST_PASSES)
    first = F.pmod(F.xxhash64(F.lit(seed), "of", "shard"), in_shard)
    last = first + quota % in_shard

    def overlap(start: Column, stop: Column) -> Column:
        return F.greatest(F.lit(0), F.least("end", stop * block_words) - F.greatest("begin", start * block_words))

    extra = overlap(first, F.least(last, in_shard)) + overlap(F.lit(0), last - in_shard)
    placed = placed.withColumn("taken", (F.col("size") * F.floor(quota / in_shard) + extra).cast("long"))
    return placed.select("doc_id", "source", "size", "source_size", "target", "taken", *[c for c in sized.columns if c == "row"])


def run_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """What a mix with source weights 5, 2, 1 in turn takes of every document."""
    docs = table(spark, data_dir, "documents")
    sized = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size"))
    return mix(staged(spark, sized, "sizes"))


def mix_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that the mix takes words of, with their columns and `taken_words`.

    Each stands there once and whole.  Readers have to apply `taken_words`: it is
    above the text's word count for repeated documents and below it for partial ones.
    """
    sized = docs.select("doc_id", "source", F.regexp_count("text", F.lit(WORD)).alias("size"), F.struct(*docs.columns).alias("row"))
    return mix(sized).filter("taken > 0").select("row.*", F.col("taken").alias("taken_words"))
