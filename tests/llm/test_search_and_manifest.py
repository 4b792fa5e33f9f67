"""Ranked search and Merkle manifests against plain-Python versions."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillroll.llm import merkle_manifest
from tillroll.llm.lexical_search import build_segments, search
from tillroll.llm.merkle_manifest import folded_root, leaf_hash, siblings_text

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
WORDS = ["Ash", "birch", "cedar", "ДУБ", "elm", "fir", "x1", "гвоздь"]


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def ranked(docs, items, k):
    """Every document scored for every item."""
    held = [(i, Counter(terms(text))) for i, text in docs if i is not None and terms(text)]
    n, total = len(held), sum(sum(c.values()) for _, c in held)
    df = Counter(t for _, c in held for t in c)
    out = []
    for item, text in items:
        scores = []
        for i, c in held:
            m = 10 + 90 * sum(c.values()) * n // total
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                for t in set(terms(text)) if t in c
            )
            if score > 0:
                scores.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scores)[:k], 1)]
    return sorted(out)


def test_search_finds_what_scoring_every_document_finds(spark):
    draw = random.Random(3)
    docs = [(i, draw.choice([" ", "-", "\n"]).join(draw.choices(WORDS, range(1, 9), k=draw.randint(0, 30)))) for i in range(400)]
    docs += [(400, None), (401, "fir " * 30000), (402, "..."), (None, "elm fir"), (7, docs[7][1]), (403, docs[9][1])]
    items = [(1, "ash BIRCH"), (2, "fir, fir; elm x1"), (3, None), (4, "nowhere"), (5, " ".join(WORDS))]
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("score", F.lit("clash")).repartition(3)
    small = build_segments(table.limit(0))
    for part in range(4):  # several segments, some of them in one task
        small = small.union(build_segments(table.filter(F.pmod(F.xxhash64("text"), F.lit(4)) == part)))
    segments = small.coalesce(2)
    got = search(segments, spark.createDataFrame(items, "item_id long, text string"), k=7)
    assert sorted(tuple(r) for r in got.collect()) == ranked(docs, items, 7)


def test_search_in_nothing(spark):
    docs = spark.createDataFrame([(1, "elm")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "elm")], "item_id long, text string")
    assert search(build_segments(docs.limit(0)), items).count() == 0
    assert search(build_segments(docs), items.limit(0)).count() == 0


def digest(*texts):
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def tree(nodes):
    """The root of ``nodes`` and the siblings of each, level by level."""
    proofs, groups = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        parents, merged = [], []
        for start in range(0, len(nodes), 16):
            run = nodes[start : start + 16]
            for j in range(len(run)):
                for i in groups[start + j]:
                    proofs[i] += "".join(run[:j] + run[j + 1 :])
            parents.append(digest(*run))
            merged.append(sum(groups[start : start + 16], []))
        nodes, groups = parents, merged
    return nodes[0], proofs


@pytest.mark.parametrize("levels", [1, 3])
def test_manifest_matches_a_tree_built_in_one_piece(spark, monkeypatch, levels):
    monkeypatch.setattr(merkle_manifest, "LEVELS", levels)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 16**levels)
    sizes = {None: 1, "a": 300, "B": 17, "é": 16, "": 2} | {f"s{i}": 1 for i in range(20)}
    rows = [(source, i if i else None, f"text {i % 7}") for source, n in sizes.items() for i in range(n)]
    rows += [("B", 3, "text 3"), ("B", 4, "another"), ("B", 5, None)]
    made = spark.createDataFrame(rows, "source string, doc_id long, text string").withColumn("root", F.lit("clash")).repartition(5)
    got = merkle_manifest.merkle_manifest(made, leaf_hash(F.col("doc_id"), F.col("text")))
    got = got.withColumn("folds", folded_root(F.col("leaf"), F.col("proof")) == F.col("root"))
    got = got.withColumn("siblings", siblings_text(F.col("proof"))).drop("proof").collect()

    def leaf(doc_id, text):
        return digest(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, text)])

    groups = {}
    for source, doc_id, text in rows:
        groups.setdefault(source, []).append((doc_id is not None, doc_id or 0, leaf(doc_id, text), doc_id))
    order = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([node[2] for node in sorted(groups[s])]) for s in order]
    root, above = tree([t[0] for t in trees])
    expected = [
        (node[3], node[2], subroot, root, proof + up)
        for s, (subroot, proofs), up in zip(order, trees, above, strict=True)
        for node, proof in zip(sorted(groups[s]), proofs, strict=True)
    ]
    assert all(r.folds for r in got)
    assert sorted(map(str, expected)) == sorted(str((r.doc_id, r.leaf, r.subroot, r.root, r.siblings)) for r in got)


def test_manifest_of_nothing(spark):
    empty = spark.createDataFrame([], "source string, doc_id long")
    assert merkle_manifest.merkle_manifest(empty, leaf_hash(F.col("doc_id"))).count() == 0
