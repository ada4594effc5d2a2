import hashlib
import random

import pyarrow as pa

from viewtide.llm import repeated_passages
from viewtide.llm.repeated_passages import cut_repeats, repeat_report


def brute_force(rows, width=50):
    seen, found = {}, {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        hit = [False] * (len(data) + 1)
        for i in range(len(data) - width + 1):
            if seen.setdefault(data[i : i + width], doc_id) < doc_id:
                hit[i : i + width] = [True] * width
        kept = bytes(b for b, h in zip(data, hit) if not h)
        runs = sum(h and not (i and hit[i - 1]) for i, h in enumerate(hit))
        found[doc_id] = (len(data), len(data) - len(kept), runs, hashlib.sha256(kept).hexdigest())
    return found


def made_up_corpus():
    """Invented texts that share passages of all lengths around 50 bytes, with edits, loops and copies."""
    rng = random.Random(9)
    words = ["a", "bé", "the", "of", "日本", "tion", "er", "x" * 9, "in"]
    passages = [" ".join(rng.choices(words, k=rng.randint(9, 60))) for _ in range(25)]
    texts = [None, "", "short", "a" * 49, "a" * 50, "a" * 51, "a" * 4000, "be " * 300, "é" * 60, "é" * 61]
    for _ in range(150):
        parts = []
        for _ in range(rng.randint(1, 5)):
            passage = rng.choice(passages)
            begin = rng.randrange(len(passage))
            parts += [passage[begin : begin + rng.randint(20, 200)], "".join(rng.choices("abcdefgh ", k=rng.randint(0, 60)))]
        texts.append("".join(parts))
    texts += texts[20:40]
    rng.shuffle(texts)
    return [(7 * i - 100, t) for i, t in enumerate(texts)]


def test_equals_brute_force(spark):
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(6)
    found = {r.doc_id: tuple(r)[1:] for r in repeat_report(spark, docs).collect()}
    assert found == brute_force(rows)


def test_only_strings_that_may_be_shared_are_compared():
    # Made-up letters: both texts hold the same 40 bytes, which is too short a passage, and differ around them.
    rng, width = random.Random(4), 50
    middle, *sides = ("".join(rng.choices("abcdefghijklmnop", k=k)) for k in (40, 400, 400, 400, 400))
    texts = [sides[0] + middle + sides[1], sides[2] + middle + sides[3]]
    batch = pa.RecordBatch.from_pydict({"doc_id": [1, 2], "text": texts})
    packed = pa.Table.from_batches(repeated_passages._parse(width, 1)(iter([batch]))).to_pandas()
    found = repeated_passages._match_phrases(width)(packed)
    begin, end = found["begin"].to_numpy(), found["end"].to_numpy()
    assert (end - begin - width + 1).sum() < 31


def test_equals_brute_force_in_small_parts(spark, monkeypatch):
    for name, size in (("SENT_AT_ONCE", 50), ("BUCKET_BYTES", 3000), ("BUCKET_STRINGS", 500)):
        monkeypatch.setattr(repeated_passages, name, size)
    rows = made_up_corpus()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = {r.doc_id: tuple(r)[1:] for r in repeat_report(spark, docs).collect()}
    assert found == brute_force(rows)


def test_stage_and_odd_rows(spark):
    passage = "made-up words that two documents share, more than fifty bytes of them é"
    rows = [(1, passage, 0, "x"), (2, f"own {passage} end", 0, "x"), (3, passage, 0, "x"), (None, passage, 5, "y"), (4, None, None, "z"), (5, "", 0, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_chars long, spans string")
    kept = cut_repeats(spark, docs, "")
    assert kept.columns == docs.columns
    assert {(r.doc_id, r.text, r.n_chars) for r in kept.collect()} == {(1, passage, 0), (2, "own  end", 8), (None, passage, 5), (4, None, None), (5, "", 0)}
    assert repeat_report(spark, docs.limit(0)).count() == 0


def test_texts_are_cut_once(spark, capsys):
    passage = "made-up words that two documents share, more than fifty bytes of them"
    docs = spark.createDataFrame([(1, passage, 0), (2, f"own {passage}", 0)], "doc_id long, text string, n_chars long")
    cut_repeats(spark, docs, "").explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1


def test_phrases_are_sent_in_small_parts(monkeypatch):
    """Invented texts of random letters; what a task orders at once must not grow with the batch."""
    sent, sizes = repeated_passages._sent, []
    monkeypatch.setattr(repeated_passages, "_sent", lambda parts, *rest: sizes.append(sum(map(len, parts))) or sent(parts, *rest))
    letters = random.Random(4).choices("abcdefghijklmnop ", k=60_000)
    texts = ["".join(letters[i:] + letters[:i]) + str(i) for i in range(150)]
    batch = pa.RecordBatch.from_pydict({"doc_id": list(range(len(texts))), "text": texts})
    assert list(repeated_passages._parse(50, 4)(iter([batch])))
    assert sum(sizes) > 400_000
    assert max(sizes) < 300_000
