import hashlib

import pytest
from pyspark.sql import functions as F

from viewtide.llm import manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, leaf string"


def _h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(doc_id, text, lang, source, n_chars):
    values = ["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)]
    return _h(*values)


def _tree(nodes):
    """The top of the nodes and the siblings of each, written out level by level."""
    paths = [[] for _ in nodes]
    below = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        for i, mine in enumerate(below):
            first = i - i % 8
            siblings = "".join(nodes[first:i]), "".join(nodes[i + 1 : first + 8])
            for leaf in mine:
                paths[leaf].append(siblings)
        below = [sum(below[i : i + 8], []) for i in range(0, len(nodes), 8)]
        nodes = [_h(*nodes[i : i + 8]) for i in range(0, len(nodes), 8)]
    return nodes[0], paths


def _expected(rows):
    by_lang = {}
    for row in rows:
        by_lang.setdefault(row[2], []).append((row[0] is not None, row[0] or 0, _leaf(*row), row))
    langs = sorted(by_lang, key=lambda x: (x is not None, (x or "").encode()))
    tops = {x: _tree([r[2] for r in sorted(by_lang[x], key=lambda r: r[:3])]) for x in langs}
    root, over = _tree([tops[x][0] for x in langs])
    out = []
    for x, above in zip(langs, over):
        for (_, _, leaf, row), path in zip(sorted(by_lang[x], key=lambda r: r[:3]), tops[x][1]):
            read = folded = _leaf(row[0], row[1] and row[1].lower(), *row[2:])
            for left, right in path + above:
                folded = _h(left, folded, right)
            out.append((row[0], leaf, tops[x][0], root, _h(*(a + b for a, b in path + above)), folded, read == leaf))
    return sorted(out, key=repr)


@pytest.mark.parametrize("n", [150, 8 * manifest.STRETCH // 5])
def test_equals_a_tree_built_level_by_level(spark, n):
    rows = [(i * 37 - 900, f"Text {i}" if i % 3 else f"text {i}", ["en", "de", None, "é"][i % 4 if i % 5 else 0], None if i % 7 == 0 else f"s{i % 3}", i) for i in range(n)]
    # Far apart ids, a language with a single row, repeated ids, repeated rows, rows without an id, and an empty text.
    rows += [(2**62, "A", "en", "s", 1), (-(2**62), "", "en", "s", 0), (5, None, "fr", None, None), (37, "B", "en", "s", 1), (37, "C", "en", "s", 1), (37, "C", "en", "s", 1), (None, "D", "en", None, 1), (None, None, None, None, None)]
    docs = spark.createDataFrame([(*r, "other") for r in rows], SCHEMA)
    found = manifest.prove_rows(spark, docs, F.lower("text"))
    assert sorted((tuple(r) for r in found.collect()), key=repr) == _expected(rows)
    assert manifest.prove_rows(spark, docs).filter("not verified").count() == 0


def test_empty_table(spark):
    assert manifest.prove_rows(spark, spark.createDataFrame([], SCHEMA)).count() == 0
