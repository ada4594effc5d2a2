"""Helpers shared by the corpus operators."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def lower_ascii(text: Column) -> Column:
    """Lower-case A to Z only; every other character stays."""
    return F.translate(text, ASCII_UPPER, ASCII_UPPER.lower())


def in_fold(doc_id: Column, folds: int, fold: int) -> Column:
    """True for the documents whose CRC-32 of the id's text leaves `fold` when divided by `folds`."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))


_WHITE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])
_WHITE_FLAGS = _WHITE.astype(np.uint8).tobytes()
_BYTES = np.where(_WHITE, np.uint64(0), np.random.default_rng(11).integers(1, 2**63, 256, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C17
_FINISH = np.uint64(0xBF58476D1CE4E5B9)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base % 2**64, np.uint64)
    steps[:1] = 1
    return np.multiply.accumulate(steps)


_KEPT_POWERS = _powers(_BASE, 1 << 17), _powers(pow(_BASE, -1, 2**64), 1 << 17)


def hashed_words(text: str | None) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text's lower-cased UTF-8 bytes, the first and last place of each word in them, and the words' 64-bit hashes.

    Words are runs of characters other than ASCII white space.  A word's hash
    is a polynomial in its bytes, taken from one weighted sum over the text,
    so there is no step for each word.  No word hashes to 0 but by chance.
    """
    raw = (text or "").encode("utf-8", "replace").lower()
    data = np.frombuffer(raw, np.uint8)
    white = np.frombuffer((b" " + raw + b" ").translate(_WHITE_FLAGS), np.uint8)
    edges = np.flatnonzero(white[1:] != white[:-1])
    starts, lasts = edges[::2], edges[1::2] - 1
    if not len(starts):
        return data, starts, lasts, np.empty(0, np.uint64)
    up, down = _KEPT_POWERS
    if len(data) > len(up):
        up, down = _powers(_BASE, len(data)), _powers(pow(_BASE, -1, 2**64), len(data))
    sums = np.add.reduceat(_BYTES[data] * up[: len(data)], starts) * down[starts]
    return data, starts, lasts, (sums ^ (sums >> np.uint64(32))) * _FINISH
