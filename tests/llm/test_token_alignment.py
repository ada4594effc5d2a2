import hashlib
import os
import random
from collections import Counter

import numpy as np
import sentencepiece
from tokenizers import Tokenizer

from viewtide.llm.token_alignment import PerfectHash, align_tokenizers, open_tokenizers

SCHEMA = "doc_id long, text string, n_a string"


def _groups(text, a, b, known):
    """The (a ids, b ids) groups of a whole text, each tokenizer encoding it in one go."""
    if not text:
        return []
    ids = a.encode(" " + text, add_special_tokens=False).ids, b.encode(text)
    tokens = [[kind.tokens[i] for i in found] for kind, found in zip(known, ids)]
    if any(b"".join(t) != (" " + text).encode() for t in tokens):
        return []
    ends = [np.cumsum([len(x) for x in t]).tolist() for t in tokens]
    cuts = [0, *sorted(set(ends[0]) & set(ends[1]))]
    return [tuple([i for i, e in zip(ids[k], ends[k]) if low < e <= high] for k in (0, 1)) for low, high in zip(cuts, cuts[1:])]


def _expected(rows):
    folder = os.environ["TOKENIZER_DIR"]
    a = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    a.encode_special_tokens = True
    b = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, "piece_bpe_32k.model"))
    known = open_tokenizers()
    grouped = [(doc_id, _groups(text, a, b, known)) for doc_id, text in rows]
    links = [[(x, y) for ga, gb in groups for x in ga for y in gb] for _, groups in grouped]
    docs = Counter(pair for found in links for pair in set(found))
    best = {}
    for (x, _), n in docs.items():
        best[x] = max(best.get(x, 0), n)
    out = []
    for (doc_id, groups), found in zip(grouped, links):
        spelt = ";".join(",".join(map(str, ga)) + "|" + ",".join(map(str, gb)) for ga, gb in groups)
        digest = hashlib.sha256(spelt.encode()).hexdigest() if groups else ""
        sizes = sum(len(g[0]) for g in groups), sum(len(g[1]) for g in groups)
        out.append((doc_id, *sizes, len(groups), len(found), sum(docs[p] == best[p[0]] for p in found), sum(docs[p] for p in found), digest))
    return sorted(out, key=repr)


def test_equals_whole_texts_encoded_in_one_go(spark):
    # Made-up texts of odd characters, marks of other tokenizers and runs of white space.
    chance = random.Random(3)
    letters = " \n\t\r  aabct'sdll<>|_ééß漢字😀▁\x00\x1c\x85\xa0　​019$$!"
    rows = [(i, "".join(chance.choices(letters, k=chance.randint(0, 60)))) for i in range(300)]
    rows += [(i, "The offered lines were, after all, not the last ones. " * (i % 5)) for i in range(300, 320)]
    rows += [(400, None), (401, ""), (402, " "), (403, "  x"), (404, "<|endoftext|> </s> <s> a"), (405, "a" * 30_000), (406, " " * 3000), (406, "x\n" * 400), (None, "x"), (None, "x")]
    docs = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    assert sorted((tuple(r) for r in align_tokenizers(spark, docs).collect()), key=repr) == _expected(rows)
    assert align_tokenizers(spark, docs.limit(0)).count() == 0


def test_perfect_hash_gives_each_key_its_own_place():
    keys = np.random.default_rng(1).choice(10**9, 50_000, replace=False)
    hashed = PerfectHash(keys)
    assert sorted(hashed.places(keys)) == list(range(len(keys)))
    assert hashed.places(np.array([10**9 + 5, 10**9 + 6])).max() < len(keys)
