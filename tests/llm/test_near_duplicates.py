import random

import numpy as np
import pyarrow as pa

from viewtide.llm import near_duplicates as module
from viewtide.llm.near_duplicates import keep_one_of_each, near_duplicates
from viewtide.operators.components import connected_components


def brute_force(rows, width, percent):
    """Component of each document by comparing all pairs of shingle sets."""
    sets = {}
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        span = min(width, len(words))
        sets[doc_id] = {tuple(words[i : i + span]) for i in range(len(words) - span + 1)} if words else set()
    component = {d: d for d in sets}

    def end(d):
        while component[d] != d:
            d = component[d]
        return d

    ids = sorted(sets)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            union = len(sets[a] | sets[b])
            if union and 100 * len(sets[a] & sets[b]) >= percent * union:
                x, y = sorted((end(a), end(b)))
                component[y] = x
    return {d: (len(sets[d]), end(d)) for d in ids}


def made_up_corpus(seed):
    """Invented texts: originals, groups of edited copies, exact copies and very short ones."""
    rng = random.Random(seed)
    words = [f"w{i}" for i in range(300)]
    texts = []
    for _ in range(40):
        base = rng.choices(words, k=rng.randint(4, 120))
        texts.append(" ".join(base))
        for _ in range(rng.choice([0, 0, 1, 12])):
            edited = list(base)
            for _ in range(rng.randint(0, max(1, len(base) // 12))):
                edited[rng.randrange(len(edited))] = rng.choice(words)
            texts.append("\n".join(edited).upper())
    texts += ["a b c d e", "a b c d e f", "a b", "a b", "a", "A", "", None, " \t ", "É b", "é b"]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_equals_all_pairs(spark):
    for width, seed in ((2, 1), (5, 2)):
        rows = made_up_corpus(seed)
        docs = spark.createDataFrame(rows, "doc_id long, text string")
        found = {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark, docs, width).collect()}
        assert found == brute_force(rows, width, 80)


def test_large_group_with_members_on_both_sides_of_the_threshold(spark, monkeypatch):
    """Invented texts: many copies of one text, edited so much that some are linked to few others or to none."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(80)]
    base = rng.choices(words, k=70)
    texts = []
    for i in range(160):
        edited = list(base)
        for _ in range(rng.randint(0, 11)):
            edited[rng.randrange(len(edited))] = rng.choice(words)
        texts += [" ".join(edited)] * (1 + (i % 50 == 0))
    rows = list(enumerate(texts))
    expected = brute_force(rows, 2, 80)
    assert len({component for _, component in expected.values()}) > 5
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    for short in (4, 1000):
        monkeypatch.setattr(module, "SHORT_LIST", short)
        assert {r.doc_id: (r.n_shingles, r.component_id) for r in near_duplicates(spark, docs, 2).collect()} == expected


def test_many_documents_linked_to_few_others_give_few_links():
    """Invented sets: a chain in which each set is like its neighbours, and sets that are like none."""
    chain = [np.arange(i, i + 100, dtype=np.uint64) for i in range(0, 600, 2)]
    apart = [np.arange(10_000 * i, 10_000 * i + 100, dtype=np.uint64) for i in range(1, 50)]
    sets = chain + apart
    group = pa.table({"component": list(range(len(sets))), "shingles": [s.tobytes() for s in sets]})
    links = module._linked_components(80)((pa.scalar(0),), group).to_pylist()
    assert len(links) == len(chain) - 1
    assert {i for link in links for i in link.values()} == set(range(len(chain)))


def test_chance_meetings_do_not_grow_with_the_corpus(spark):
    """Invented texts of the same few hundred words: they share phrases, but no list holds two of them."""
    rng = random.Random(3)
    words = [f"w{i}" for i in range(60)]
    rows = [(i, " ".join(rng.choices(words, k=150))) for i in range(1500)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    signed = docs.mapInArrow(module._signatures(2), "doc_id long, n_shingles long, set_high long, set_low long, signature binary")
    assert module._postings(signed, 80).count() < len(rows)


def test_coordinates_are_compared_once(spark, capsys):
    posted = spark.createDataFrame([(1, 5, 9, 20, bytearray(48))], "value long, doc_id long, typical long, n long, short binary")
    module._typical_links(posted, 80).explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_odd_rows(spark):
    rows = [(1, "a b c d e f g", "x"), (1, "a b c d e f g", "x"), (None, "a b c d e f g", "y"), (3, None, "z"), (4, "a b c d e f g", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    found = sorted((r.doc_id or 0, r.component_id, r.kept) for r in near_duplicates(spark, docs).collect())
    assert found == [(0, None, True), (1, 1, True), (1, 1, True), (3, 3, True), (4, 1, False)]
    kept = keep_one_of_each(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 1, 3]
    assert near_duplicates(spark, docs.limit(0)).count() == 0


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(i, i + 1) for i in range(700)]
    star = [(5000, 1000 + i) for i in range(300)]
    edges = spark.createDataFrame(chain + star + [(9000, 9000), (None, 3)], "a long, b long")
    found = {r.node: r.component for r in connected_components(spark, edges).collect()}
    assert found == {i: 0 for i in range(701)} | {i: 1000 for i in [*range(1000, 1300), 5000]} | {9000: 9000}
