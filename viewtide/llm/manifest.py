"""A Merkle manifest of a document table: one hash that vouches for every row.

Each row is a leaf.  The leaves of a language go by doc_id into a tree in which
every eight neighbours make a node; the languages' subroots make the root the
same way.  A row's proof is the list of its siblings on the way up, from which
anyone who has the row can recompute the root.

A leaf's place is its doc_id's rank among those of its language.  Bitmaps of 64
ids each are merged per language, and a directory above them counts the bits
before each bitmap, so a rank is one look-up and a count of bits; the leaves
are never sorted.  A task then puts the leaves of one stretch into an array by
their places and reduces four levels at once.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from viewtide.llm.common import table
from viewtide.session import staged

FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]
ARITY = 8
#: Levels that one task reduces, and the nodes that it holds for that.
LEVELS = 4
STRETCH = ARITY**LEVELS
#: Bits of a bitmap's number that one level of the directory tells apart.
DIRECTORY_BITS = 20

NODES = "tree string, place long, nodes long, node string"
PATHS = "tree string, place long, lefts array<string>, rights array<string>"
PROVEN = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string, verified boolean"


def leaf_hash(fields: list[Column]) -> Column:
    """SHA-256 of the fields, each as its length in bytes, a colon and itself, or `-` if null."""

    def marked(field: Column) -> Column:
        text = field.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*map(marked, fields)), 256)


def ranked(rows: DataFrame) -> DataFrame:
    """Add `place`, the row's rank from 0 in its `tree` by doc_id, and `nodes`, how many rows the tree has.

    Rows without a doc_id come first.  Rows of a tree that share a doc_id go by
    their leaves.
    """
    spark = rows.sparkSession
    bitmap = F.shiftright("doc_id", 6)
    bit = F.expr("shiftleft(1L, cast(doc_id & 63 as int))")
    words = rows.groupBy("tree", bitmap.alias("word")).agg(F.bit_or(bit).alias("bits"), F.count(F.lit(1)).alias("ids"))
    words = staged(spark, words, "bitmaps")

    # The directory: rows before each bitmap among its siblings, those before its parent among theirs, and so on.
    levels = [F.shiftright("word", k * DIRECTORY_BITS) for k in range(4)]
    above = words.select("tree", "ids", *(level.alias(f"w{k}") for k, level in enumerate(levels)))
    before = F.lit(0)
    directory = words.select("tree", "word", *(level.alias(f"w{k}") for k, level in enumerate(levels[1:], 1)), "bits", "ids")
    for k in range(3):
        parent = ["tree", f"w{k + 1}"] if k < 2 else ["tree"]
        counted = above.groupBy("tree", *(f"w{j}" for j in range(k, 3))).agg(F.sum("ids").alias("n"))
        ahead = Window.partitionBy(*parent).orderBy(f"w{k}").rowsBetween(Window.unboundedPreceding, -1)
        column = f"before{k}"
        sums = counted.select(F.col("tree").alias("t"), F.col(f"w{k}").alias("w"), F.coalesce(F.sum("n").over(ahead), F.lit(0)).alias(column))
        at = F.col("word") if k == 0 else F.col(f"w{k}")
        directory = directory.join(sums, (F.col("tree") == F.col("t")) & at.eqNullSafe(F.col("w"))).drop("t", "w")
        before = before + F.col(column)
    sizes = words.groupBy(F.col("tree").alias("t")).agg(F.sum("ids").alias("nodes"))
    directory = directory.join(sizes, F.col("tree") == F.col("t")).select(
        F.col("tree").alias("t"), F.col("word").alias("w"), "bits", before.alias("before"), "nodes", (F.coalesce(F.bit_count("bits"), F.lit(0)) < F.col("ids")).alias("shared")
    )
    directory = staged(spark, directory, "bitmap_directory")
    found = rows.join(directory, (F.col("tree") == F.col("t")) & bitmap.eqNullSafe(F.col("w"))).drop("t", "w")
    place = (F.col("before") + F.expr("bit_count(shiftleft(bits, 63 - cast(doc_id & 63 as int)))") - 1).alias("place")
    if directory.filter("shared").isEmpty():
        return found.select(*rows.columns, place, "nodes")
    found = staged(spark, found.withColumn("word", bitmap), "leaves")
    within = F.row_number().over(Window.partitionBy("tree", "word").orderBy("doc_id", "leaf")) - 1
    alone, shared = found.filter(~F.col("shared")), found.filter("shared")
    return alone.select(*rows.columns, place, "nodes").unionByName(shared.select(*rows.columns, (F.col("before") + within).alias("place"), "nodes"))


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _heights(nodes: int) -> int:
    """Levels above this many nodes, at most those that one task reduces."""
    return next((k for k in range(LEVELS) if nodes <= ARITY**k), LEVELS)


def _grown(rows: pd.DataFrame) -> list[np.ndarray]:
    """One stretch of a tree from its nodes up, each level an array by place."""
    level = np.empty(len(rows), object)
    level[rows["place"].to_numpy() % STRETCH] = rows["node"].to_numpy()
    grown = [level]
    for _ in range(_heights(int(rows["nodes"].iloc[0]))):
        level = np.array([_hash("".join(level[i : i + ARITY])) for i in range(0, len(level), ARITY)], object)
        grown.append(level)
    return grown


def _reduced(rows: pd.DataFrame) -> pd.DataFrame:
    top = _grown(rows)[-1][0]
    return pd.DataFrame({"tree": rows["tree"].iloc[:1].array, "place": rows["place"].iloc[:1].array // STRETCH, "nodes": -(-rows["nodes"].iloc[:1].array // STRETCH), "node": [top]})


Path = list[tuple[str, str]]


def _paths(grown: list[np.ndarray], above: Path) -> list[Path]:
    """For each node of the lowest level the siblings to its left and right, level by level up to the root."""
    paths = [above]
    for level in grown[-2::-1]:
        runs = [level[i : i + ARITY].tolist() for i in range(0, len(level), ARITY)]
        paths = [[("".join(run[:i]), "".join(run[i + 1 :])), *path] for run, path in zip(runs, paths) for i in range(len(run))]
    return paths


def _folded(node: str, path: Path) -> str:
    for left, right in path:
        node = _hash(left + node + right)
    return node


def _above(paths: pd.DataFrame) -> Path:
    return list(zip(paths["lefts"].iloc[0], paths["rights"].iloc[0]))


def _descended(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
    paths = _paths(_grown(rows), _above(above))
    places = rows["place"].to_numpy()
    mine = [paths[i] for i in places % STRETCH]
    return pd.DataFrame({"tree": rows["tree"].array, "place": places, "lefts": [[a for a, _ in p] for p in mine], "rights": [[b for _, b in p] for p in mine]})


def _stretches(df: DataFrame):
    return df.groupBy("tree", F.floor(F.col("place") / STRETCH).alias("stretch"))


def _climb(spark: SparkSession, nodes: DataFrame) -> list[DataFrame]:
    """The nodes and what is left after each pass over them; in the end one node for each tree."""
    passes = [nodes]
    while len(passes) == 1 or not passes[-1].filter("nodes > 1").isEmpty():
        passes.append(staged(spark, _stretches(passes[-1]).applyInPandas(_reduced, NODES), "nodes"))
    return passes


def _descend(passes: list[DataFrame], above: DataFrame) -> DataFrame:
    """Paths of the first pass's results, given those of the trees' tops."""
    for nodes in passes[-2:0:-1]:
        above = _stretches(nodes).cogroup(above.groupBy("tree", "place")).applyInPandas(_descended, PATHS)
    return above


def prove_rows(spark: SparkSession, docs: DataFrame, found: Column | None = None) -> DataFrame:
    """PROVEN columns for every row of `docs` (FIELDS, other columns ignored).

    `found` is each row's text as read back from a copy (default: `text`).  The
    row is verified if its proof leads from the text found to the root.
    `subroot` is the top of the row's language, and `proof_sha256` the digest
    of its siblings.  Rows without a language, and rows without a doc_id, are
    leaves too; so is each of several rows with the same doc_id.  An empty
    table gives no rows.
    """
    tree = F.coalesce(F.concat(F.lit("1"), F.col("lang")), F.lit("0"))
    fields = [F.col(c) for c in FIELDS]
    leaf = leaf_hash(fields).alias("leaf")
    read = leaf_hash([*fields[:-1], found]).alias("read_leaf") if found is not None else leaf.alias("read_leaf")
    leaves = staged(spark, docs.select(F.col("doc_id").cast("long").alias("doc_id"), tree.alias("tree"), leaf, read), "leaves")
    leaves = staged(spark, ranked(leaves), "ranked_leaves")
    passes = _climb(spark, leaves.select("tree", "place", "nodes", F.col("leaf").alias("node")))

    # The languages' tops are the nodes of one more tree.  There are as many as languages.
    place = (F.row_number().over(Window.orderBy("tree")) - 1).cast("long").alias("place")
    tops = passes[-1].select(F.col("tree").alias("language"), "node", place, F.lit(passes[-1].count()).cast("long").alias("nodes"))
    tops = staged(spark, tops, "subroots")
    over = _climb(spark, tops.select(F.lit("").alias("tree"), "place", "nodes", "node"))
    top = over[-1].select("tree", "place", F.array().cast("array<string>").alias("lefts"), F.array().cast("array<string>").alias("rights"))
    paths = _stretches(over[0]).cogroup(_descend(over, top).groupBy("tree", "place")).applyInPandas(_descended, PATHS)
    paths = staged(spark, paths, "language_paths").join(tops.select("language", "place"), "place")
    n_over = F.size("lefts")
    above = paths.select(F.col("language").alias("tree"), F.lit(0).cast("long").alias("place"), "lefts", "rights")
    over_levels = (paths.select(n_over.alias("n")).first() or [0])[0]

    def proven(rows: pd.DataFrame, above: pd.DataFrame) -> pd.DataFrame:
        over_stretch = _above(above)
        grown = _grown(rows.rename(columns={"leaf": "node"}))
        subroot = _folded(grown[-1][0], over_stretch[: len(over_stretch) - over_levels])
        root = _folded(grown[-1][0], over_stretch)
        paths = _paths(grown, over_stretch)
        mine = [paths[i] for i in rows["place"].to_numpy() % STRETCH]
        folded = [_folded(leaf, path) for leaf, path in zip(rows["read_leaf"], mine)]
        proofs = [_hash("".join([left + right for left, right in path])) for path in mine]
        return pd.DataFrame(
            {"doc_id": rows["doc_id"].array, "leaf": rows["leaf"].array, "subroot": subroot, "root": root, "proof_sha256": proofs, "folded_root": folded, "verified": [f == root for f in folded]}
        )

    return _stretches(leaves).cogroup(_descend(passes, above).groupBy("tree", "place")).applyInPandas(proven, PROVEN)
