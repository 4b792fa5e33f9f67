"""Removal of repeated passages against a dictionary of all windows."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tillroll.llm.repeated_passages import SPAN, drop_repeated_passages


def by_hand(docs):
    """Spans and kept bytes of each document, from the first owner of every window."""
    texts = [(i, (t or "").encode()) for i, t in docs]
    first = {}
    for i, text in texts:
        for at in range(len(text) - SPAN + 1 if i is not None else 0):
            window = text[at : at + SPAN]
            first[window] = min(i, first.get(window, i))
    out = []
    for i, text in texts:
        gone = bytearray(len(text))
        for at in range(len(text) - SPAN + 1 if i is not None else 0):
            if first[text[at : at + SPAN]] < i:
                gone[at : at + SPAN] = b"\1" * SPAN
        edges = [at for at in range(len(text) + 1) if (at and gone[at - 1]) != (at < len(text) and gone[at])]
        kept = bytes(b for b, g in zip(text, gone) if not g)
        out.append((i, len(text), list(zip(edges[::2], edges[1::2])), kept))
    return sorted(out, key=str)


def made_up_documents(seed):
    """Random letters with shared passages, copies, runs of one letter and odd rows."""
    draw = random.Random(seed)

    def letters(n):
        return "".join(draw.choices("abcdeё \0", k=n))

    passages = [letters(n) for n in (49, 50, 51, 90, 400)]
    docs = []
    for i in range(300):
        pieces = [letters(draw.randint(0, 120)) for _ in range(3)]
        if i % 3 == 0:
            pieces.insert(draw.randint(0, 3), passages[4])
        pieces.insert(draw.randint(0, 3), draw.choice(passages))
        docs.append((i * 7 % 300, "".join(pieces)))
    docs += [(300, None), (301, ""), (302, docs[5][1]), (303, docs[5][1]), (None, docs[6][1]), docs[7]]
    docs += [(304, "a" * 5000), (305, "a" * 700 + "b"), (-4, "ab" * 400), (306, "ab" * 90), (307, letters(9) * 50)]
    return docs


@pytest.mark.parametrize("part_bytes, wide", [(4 << 20, 2000), (9000, 2000), (9000, 5)])
def test_every_repeated_byte_goes(spark, part_bytes, wide):
    docs = made_up_documents(part_bytes + wide)
    table = spark.createDataFrame(docs, "doc_id long, text string").withColumn("part", F.lit("clash")).repartition(5)
    got = [
        (r.doc_id, r.n_bytes, [(s.start, s.end) for s in r.spans], bytes(r.kept))
        for r in drop_repeated_passages(table, part_bytes, wide).collect()
    ]
    assert sorted(got, key=str) == by_hand(docs)


def test_nothing_to_compare(spark):
    assert drop_repeated_passages(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    short = spark.createDataFrame([(1, "x"), (2, None)], "doc_id long, text string")
    assert [(r.doc_id, r.n_bytes, r.spans) for r in drop_repeated_passages(short).orderBy("doc_id").collect()] == [
        (1, 1, []), (2, 0, []),
    ]
