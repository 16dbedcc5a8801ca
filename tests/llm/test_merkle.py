"""The hash trees against plain recursion over sorted rows."""

import random
from hashlib import sha256

import pytest

from seatline.llm import merkle


def H(*texts):
    return sha256("".join(texts).encode()).hexdigest()


def leaf(row, text):
    values = [row.doc_id, row.source, row.lang, row.n_chars, text]
    return H(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def tree(digests):
    """The top of the tree over ``digests``, and every digest's siblings from the lowest level up."""
    siblings = [[] for _ in digests]
    nodes, members = digests, [[i] for i in range(len(digests))]
    while len(nodes) > 1:
        for start in range(0, len(nodes), 16):
            for k in range(start, min(start + 16, len(nodes))):
                for i in members[k]:
                    siblings[i].append((nodes[start:k], nodes[k + 1:start + 16]))
        members = [sum(members[k:k + 16], []) for k in range(0, len(nodes), 16)]
        nodes = [H(*nodes[k:k + 16]) for k in range(0, len(nodes), 16)]
    return nodes[0], siblings


def expected(rows):
    by_source = {}
    for row in rows:
        by_source.setdefault(row.source, []).append(row)
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for source in order:
        docs = sorted(by_source[source], key=lambda r: (r.doc_id is not None, r.doc_id or 0, leaf(r, r.text)))
        trees[source] = docs, *tree([leaf(r, r.text) for r in docs])
    root, above = tree([trees[s][1] for s in order])
    for source, over in zip(order, above):
        docs, subroot, siblings = trees[source]
        for row, below in zip(docs, siblings):
            folded, way = leaf(row, row.received_text), below + over
            for left, right in way:
                folded = H(*left, folded, *right)
            yield row.doc_id, leaf(row, row.text), subroot, root, ["".join(a + b) for a, b in way], folded, folded == root


@pytest.mark.parametrize("block", (20, 256))
def test_proofs_equal_those_of_plain_recursion(spark, monkeypatch, block):
    monkeypatch.setattr(merkle, "BLOCK", block)
    pick = random.Random(5)
    # Made up for the test: one source holds most documents, many hold one or two, and some ids are missing or repeated.
    rows = [(i, pick.choice([None, "", f"Text {i}", "étude"]), "big" if i % 3 else pick.choice([None, "", "é", "z", "-", f"s{i}"]),
             pick.choice([None, "en"]), pick.choice([None, i])) for i in range(700)]
    rows += [(None, "no id", "big", None, None), (None, "no id", "big", None, None), (5, "again", "big", "en", 1)]
    rows = [(*r, (r[1] or "changed") if k % 5 else None if k % 2 else "changed", "clash") for k, r in enumerate(rows)]
    docs = spark.createDataFrame(
        rows, "doc_id long, text string, source string, lang string, n_chars long, received_text string, leaf string").repartition(7)
    got = merkle.verify_copies(docs).collect()
    key = lambda r: (r[0] is not None, r[0] or 0, r[1], r[4], r[5])
    assert sorted(map(tuple, got), key=key) == sorted(expected(docs.collect()), key=key)
    assert {r.verified for r in got} == {True, False}


def test_small_tables(spark):
    docs = spark.createDataFrame([(1, "one", None, "en", 3, "one")],
                                 "doc_id long, text string, source string, lang string, n_chars long, received_text string")
    row = merkle.verify_copies(docs).first()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof == [] and row.verified
    assert merkle.verify_copies(docs.limit(0)).count() == 0
