"""Proofs and roots against a plain recursive Merkle tree."""

from __future__ import annotations

import hashlib

import pytest

from petreach.llm import merkle

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, presented string, tree int, at string"


def _hash(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def _leaf(*values):
    return _hash(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _climb(nodes):
    """The top node, and per node its steps (siblings before, siblings after) towards it."""
    steps = [[] for _ in nodes]
    under = [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                for leaf in under[i]:
                    steps[leaf].append(("".join(nodes[run[0] : i]), "".join(nodes[i + 1 : run[-1] + 1])))
        under = [[leaf for i in run for leaf in under[i]] for run in runs]
        nodes = [_hash(*(nodes[i] for i in run)) for run in runs]
    return nodes[0], steps


def _expected(rows):
    languages = sorted({r[2] for r in rows}, key=lambda x: (x is not None, (x or "").encode()))
    trees = []
    for lang in languages:
        own = [(d, _leaf(d, s, la, n, t), _leaf(d, s, la, n, p)) for d, s, la, n, t, p, *_ in rows if la == lang]
        own.sort(key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
        trees.append((own, *_climb([r[1] for r in own])))
    root, upper = _climb([t[1] for t in trees])
    out = []
    for (own, subroot, steps), to_root in zip(trees, upper, strict=True):
        for (doc_id, leaf, shown), path in zip(own, steps, strict=True):
            path, folded = path + to_root, shown
            for before, after in path:
                folded = _hash(before, folded, after)
            out.append((doc_id, leaf, subroot, root, _hash(*(b + a for b, a in path)), folded, folded == root))
    return sorted(out, key=str)


@pytest.mark.parametrize("asking_bits", [1, 12])
def test_proofs_match_a_recursive_tree(spark, monkeypatch, asking_bits):
    monkeypatch.setattr(merkle, "ASKING_BITS", asking_bits)
    rows = []
    for lang, size in {"en": 600, "dé": 65, None: 9, "fr": 8, "": 1, **{f"x{i}": 2 for i in range(6)}}.items():
        for i in range(size):
            doc_id = i * 37 % 1009 if i % 50 else None
            text = ["A Text", "", None, "é" * 300][i % 4]
            rows.append((doc_id, None if i % 7 == 0 else "s", lang, i % 3, text, text.lower() if text and i % 3 else text, 1, "x"))
    rows += rows[:20]
    found = merkle.checked_rows(spark.createDataFrame(rows, SCHEMA).repartition(5))
    assert sorted((tuple(r) for r in found.collect()), key=str) == _expected(rows)


def test_one_row_and_no_row(spark):
    row = (1, "s", "en", 1, "a", "b", 1, "x")
    assert [tuple(r) for r in merkle.checked_rows(spark.createDataFrame([row], SCHEMA)).collect()] == _expected([row])
    assert merkle.checked_rows(spark.createDataFrame([], SCHEMA)).collect() == []
