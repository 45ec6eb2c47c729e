"""The manifest against trees hashed in one piece."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from crease.llm import manifest
from tests.llm.common import ODD, empty, table


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def proofs(nodes):
    """The root of some nodes, and the siblings of each on the way there."""
    beside, place = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for k, at in enumerate(place):
            first = at - at % 8
            beside[k].append((nodes[first:at], nodes[at + 1:first + 8]))
            place[k] = at // 8
        nodes = [digest(*nodes[k:k + 8]) for k in range(0, len(nodes), 8)]
    return nodes[0], beside


def whole(rows):
    """Every row's leaf, subroot, root, proof digest, and the folded root."""
    written = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    trees = {}
    for i, tree, text in rows:
        leaf = digest(written(i), written(text))
        trees.setdefault(tree, []).append((i is not None, i or 0, leaf, digest(written(i), written(text and text.lower()))))
    order = sorted(trees, key=lambda t: (t is not None, (t or "").encode()))
    found = [proofs([leaf for _, _, leaf, _ in sorted(trees[t])]) for t in order]
    root, upper = proofs([subroot for subroot, _ in found])
    for t, (subroot, inner), above in zip(order, found, upper):
        for (known, i, leaf, changed), way in zip(sorted(trees[t]), inner):
            node = changed
            for left, right in way + above:
                node = digest(*left, node, *right)
            proof = digest(*(x for left, right in way + above for x in left + right))
            yield i if known else None, leaf, subroot, root, proof, node, node == root


@pytest.mark.parametrize("sizes", [{"a": 1}, {"a": 8}, {None: 9, "é": 1, "b": 70}, {f"t{k}": k % 4 + 1 for k in range(70)}])
def test_manifest_equals_whole_trees(spark, sizes):
    rows = [(k, t, f"Text {k} é" if k % 3 else "small") for t, n in sizes.items() for k in range(n)]
    check(spark, rows + [(0, "a", None)])


def check(spark, rows):
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, lang string, text string, t string")
    got = manifest.build(df, "doc_id", "lang", "doc_id", manifest.leaf_hash("doc_id", "text"), manifest.leaf_hash("doc_id", F.lower("text")))
    assert sorted(map(str, (tuple(r) for r in got.collect()))) == sorted(map(str, whole(rows)))


def test_trees_of_many_blocks(spark):
    """A tree of 10 blocks, the last of them with one leaf, beside small trees."""
    check(spark, [(k, "big", f"T{k}") for k in range(9 * manifest.BLOCK + 1)] + [(k, t, "x") for t in ("a", "z", None) for k in range(3)])


def test_odd_rows(spark):
    check(spark, [(i, "x", t) for i, t in ODD])
    assert manifest.build(empty(spark), "doc_id", "source", "doc_id", manifest.leaf_hash("text")).count() == 0
    lone = manifest.build(table(spark, ODD[:1]), "doc_id", "source", "doc_id", manifest.leaf_hash("text")).first()
    assert lone.leaf == lone.subroot == lone.root == lone.folded_root and lone.proof_sha256 == digest()
