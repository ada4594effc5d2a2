from pyspark.sql import functions as F

from viewtide.llm.fingerprints import SUBSETS, fingerprints, fit_lexicon, likeness


def test_equal_changed_other_and_odd_texts(spark):
    """Invented texts: a copy, one with a tenth of its words changed, an unrelated one, and empty ones."""
    base = [f"w{i}" for i in range(200)]
    texts = {1: " ".join(base), 2: " ".join(base), 3: " ".join(base[:180] + [f"x{i}" for i in range(20)]), 4: " ".join(f"y{i}" for i in range(200)), 5: None, 6: ""}
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    # In six texts a shared term is a common one, so the band has no upper end here.
    found = fingerprints(docs, fit_lexicon(docs, most_share=1.0))
    parts = {r.doc_id: r for r in found.collect()}
    assert parts[1].fingerprint == parts[2].fingerprint and parts[5].fingerprint == parts[6].fingerprint
    assert all(len(r.fingerprint) == 16 * SUBSETS for r in parts.values())
    pairs = spark.createDataFrame([(parts[1].parts, parts[k].parts) for k in (2, 3, 4)], "a array<long>, b array<long>")
    same, changed, other = (r[0] for r in pairs.select(likeness(F.col("a"), F.col("b"))).collect())
    assert same == 1 and 0.3 < changed <= 1 and other < 0.2
