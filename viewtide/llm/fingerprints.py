"""Document fingerprints from the terms of a document-frequency band (I-Match).

Terms that are too common or too rare say little about which document a text
is, so only terms within a band of inverse document frequency make up the
lexicon.  A fingerprint holds one hash for each of several randomised subsets
of the lexicon: the hash of the text's sorted distinct terms in that subset.
Texts that share most terms agree on most subsets.

Subsets are nested: those of one seed hold the terms whose hash begins with
the same 0, 1, 2, ... bits as the seed.  A text uses the smallest one in which
it has a term, so a fingerprint works for ten words and for ten thousand.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BETWEEN_TERMS = r"[\x20\x09-\x0D]+"
SLOTS = 1 << 20
SUBSETS = 16
LEAST_SHARE = 0.001
MOST_SHARE = 0.1


@dataclass(frozen=True)
class Lexicon:
    """Which of the SLOTS hashed terms lie in the band, seven bits to a byte (about 150 KB, whatever the corpus)."""

    bits: bytes


def _bound(value: Column, use: Callable[[Column], Column]) -> Column:
    """use(value) with the value computed once, however often it is used."""
    return F.transform(F.array(value), use)[0]


def _terms(text: Column) -> Column:
    """Distinct hashes of a text's lower-cased terms, 63 bits each; null and empty texts have none."""
    terms = F.array_distinct(F.array_remove(F.split(F.lower(F.coalesce(text, F.lit(""))), BETWEEN_TERMS), ""))
    return F.transform(terms, lambda t: F.shiftrightunsigned(F.xxhash64(t), 1))


def fit_lexicon(docs: DataFrame, least_share: float = LEAST_SHARE, most_share: float = MOST_SHARE) -> Lexicon:
    """The terms that between `least_share` and `most_share` of all documents hold, and two documents at least.

    Frequencies are counted over every row of `docs` (text), for each of SLOTS
    hashed terms.  Only the resulting bits come to the driver.
    """
    counted = docs.select(F.explode(_terms(F.col("text"))).alias("term")).groupBy((F.col("term") % SLOTS).alias("slot")).agg(F.count(F.lit(1)).alias("held_by"))
    total = docs.count()
    band = counted.filter((F.col("held_by") >= max(2, least_share * total)) & (F.col("held_by") <= max(2, most_share * total)))
    bit = F.call_function("shiftleft", F.lit(1), (F.col("slot") % 7).cast("int"))
    packed = band.groupBy(F.floor(F.col("slot") / 7).cast("int").alias("at")).agg(F.bit_or(bit).alias("bits")).collect()
    bits = bytearray(SLOTS // 7 + 1)
    for row in packed:
        bits[row["at"]] = row["bits"]
    return Lexicon(bytes(bits))


def _seeds() -> list[int]:
    """A number below 2^63 for each subset, spread evenly so that the subsets are apart from the first bits on."""
    step = (1 << 63) // SUBSETS
    return [k * step + (0x9E3779B97F4A7C15 * (k + 1)) % step for k in range(SUBSETS)]


def _distance_from(seed: int) -> Callable[[Column], Column]:
    return lambda term: term.bitwiseXOR(F.lit(seed))


def fingerprint_parts(text: Column, lexicon: Lexicon) -> Column:
    """The fingerprint as an array of SUBSETS hashes.

    A text without any term of the lexicon is described by all of its terms;
    a text without terms has zeros.  Equal texts have equal fingerprints.
    """
    bits = F.lit(lexicon.bits)

    def inside(term: Column) -> Column:
        slot = (term % SLOTS).cast("int")
        seven = F.ascii(F.substring(bits, F.floor(slot / 7).cast("int") + 1, F.lit(1)).cast("string"))
        return F.call_function("shiftright", seven, slot % 7).bitwiseAND(F.lit(1)) == 1

    def near(away: Column) -> Column:
        # Terms agreeing with the seed on as many first bits as the nearest one does.
        least_power = F.call_function("shiftleft", F.lit(1).cast("long"), F.length(F.bin(F.array_min(away))))
        return _bound(least_power, lambda power: F.xxhash64(F.array_sort(F.filter(away, lambda a: (a < power) | (power <= 0)))))

    def all_parts(terms: Column) -> Column:
        away = [F.transform(terms, _distance_from(seed)) for seed in _seeds()]
        return F.when(F.size(terms) > 0, F.array(*[_bound(a, near) for a in away])).otherwise(F.array_repeat(F.lit(0).cast("long"), SUBSETS))

    def banded(terms: Column) -> Column:
        return _bound(F.filter(terms, inside), lambda band: _bound(F.when(F.size(band) > 0, band).otherwise(terms), all_parts))

    return _bound(_terms(text), banded)


def fingerprint_text(parts: Column) -> Column:
    """The fingerprint as text: 16 hexadecimal digits for each subset."""
    return F.array_join(F.transform(parts, lambda p: F.lpad(F.hex(p), 16, "0")), "")


def likeness(a: Column, b: Column) -> Column:
    """The share of subsets on which two fingerprints agree, 0 to 1."""
    same = F.filter(F.zip_with(a, b, lambda x, y: x == y), lambda s: s)
    return F.size(same) / F.lit(float(SUBSETS))


def fingerprints(docs: DataFrame, lexicon: Lexicon | None = None) -> DataFrame:
    """(doc_id, fingerprint, parts) for every row of `docs` (doc_id, text); null texts count as empty."""
    lexicon = lexicon or fit_lexicon(docs)
    parts = docs.select("doc_id", fingerprint_parts(F.col("text"), lexicon).alias("parts"))
    return parts.select("doc_id", fingerprint_text(F.col("parts")).alias("fingerprint"), "parts")
