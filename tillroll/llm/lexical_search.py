"""Ranked lexical search with the Best Position Algorithm.

The documents are read once into segments, each an index of the documents that
one task read in a row: for every term, the documents that hold it and how often.
A search ranks a block of items against one segment at a time and joins the best
of all segments.

In a segment, each term of an item has an impact list: its documents by falling
contribution to the score.  The lists are read from the top in step.  A document
found in one list is looked up in all the others at once, which gives its whole
score and its positions there.  The best position of a list is the last one up to
which every position was seen, by reading or by looking up, and an unseen document
can only score what the lists hold beyond their best positions.  The search stops
when that is strictly below the kth score, so that ties are never lost.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.stages import settled, slices

SEGMENT_POSTINGS = 1 << 20
ITEMS_AT_ONCE = 4096
SEGMENT_SCHEMA = (
    "ids binary, lengths binary, terms array<string>, ends binary, places binary, counts binary, n_docs long, n_terms long"
)

_SPACED = bytes(
    c + 32 if 65 <= c <= 90 else c if c >= 128 or 48 <= c <= 57 or 97 <= c <= 122 else 32 for c in range(256)
)


def terms_of(text: str | None) -> list[bytes]:
    """The runs of ASCII letters, digits and non-ASCII characters of a text, with A-Z in lower case."""
    return (text or "").encode().translate(_SPACED).split()


class _Segment:
    """The index of some documents while it grows."""

    def __init__(self) -> None:
        self.ids, self.lengths, self.size = [], [], 0
        self.postings: dict[bytes, tuple[list[int], list[int]]] = {}

    def add(self, doc_id: int, terms: list[bytes]) -> None:
        place = len(self.ids)
        self.ids.append(doc_id)
        self.lengths.append(len(terms))
        counts = Counter(terms)
        self.size += len(counts)
        for term, count in counts.items():
            held = self.postings.get(term)
            if held is None:
                self.postings[term] = ([place], [count])
            else:
                held[0].append(place)
                held[1].append(count)

    def row(self) -> pa.RecordBatch:
        terms = sorted(self.postings)
        lists = [self.postings[term] for term in terms]

        def joined(part: int) -> bytes:
            return np.fromiter((n for held in lists for n in held[part]), np.int32, self.size).tobytes()

        return pa.RecordBatch.from_pydict({
            "ids": pa.array([np.array(self.ids, np.int64).tobytes()], pa.binary()),
            "lengths": pa.array([np.array(self.lengths, np.int64).tobytes()], pa.binary()),
            "terms": pa.array([[term.decode() for term in terms]], pa.list_(pa.string())),
            "ends": pa.array([np.cumsum([len(held[0]) for held in lists], dtype=np.int64).tobytes()], pa.binary()),
            "places": pa.array([joined(0)], pa.binary()),
            "counts": pa.array([joined(1)], pa.binary()),
            "n_docs": pa.array([len(self.ids)], pa.int64()),
            "n_terms": pa.array([sum(self.lengths)], pa.int64()),
        })


def _indexed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    segment = _Segment()
    for batch in slices(batches):
        for doc_id, text in zip(batch["id"].to_pylist(), batch["text"].to_pylist(), strict=True):
            terms = terms_of(text)
            if terms:
                segment.add(doc_id, terms)
            if segment.size >= SEGMENT_POSTINGS:
                yield segment.row()
                segment = _Segment()
    if segment.size:
        yield segment.row()


def build_segments(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents of ``docs`` that have an id and a term, as a stored table of segments."""
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return settled(texts.filter("id IS NOT NULL").mapInArrow(_indexed, SEGMENT_SCHEMA), "segments")


class _Impacts:
    """The impact lists of some terms in one segment."""

    def __init__(self, row: dict, weights: dict[str, int], n_docs: int, n_terms: int):
        self.ids = np.frombuffer(row["ids"], np.int64)
        lengths = np.frombuffer(row["lengths"], np.int64)
        damping = 10 + (90 * lengths * n_docs) // n_terms
        bounds = np.concatenate([[0], np.frombuffer(row["ends"], np.int64)])
        found = [(i, term) for i, term in enumerate(row["terms"]) if term in weights]
        self.lists = {term: i for i, (_, term) in enumerate(found)}
        spans = [slice(bounds[i], bounds[i + 1]) for i, _ in found]
        places, counts = np.frombuffer(row["places"], np.int32), np.frombuffer(row["counts"], np.int32)
        none = np.empty(0, np.int64)
        place = np.concatenate([none, *[places[s] for s in spans]]).astype(np.int64)
        count = np.concatenate([none, *[counts[s] for s in spans]]).astype(np.int64)
        sizes = np.array([s.stop - s.start for s in spans], np.int64)
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        number = np.repeat(np.arange(len(found)), sizes)
        weight = np.array([weights[term] for _, term in found], np.int64)
        self.gain = weight[number] * ((1_000_000_000 * count) // (1000 * count + 8 * damping[place]))
        self.key = number * len(self.ids) + place  # ascending, so a document's entry in any list is found by bisection
        order = np.lexsort((-self.gain, number))
        self.position = np.empty(len(order), np.int64)
        self.position[order] = np.arange(len(order))
        self.place, self.falling = place[order], self.gain[order]

    def best(self, terms: Iterable[str], k: int, floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Places and scores of the ``k`` best documents, ties to the smaller id.

        Documents below ``floor`` may be missing.
        """
        lists = np.array([self.lists[t] for t in terms if t in self.lists], np.int64)
        places, scores = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(lists):
            return places, scores
        starts, ends = self.starts[lists], self.starts[lists + 1]
        bases = np.concatenate([[0], np.cumsum(ends - starts)])
        seen = np.zeros(bases[-1] + 1, bool)  # every position of the item's lists; the last one stays unseen
        known = np.zeros(len(self.ids), bool)
        best, step = starts.copy(), 8
        while True:
            read = np.concatenate([self.place[b : min(b + step, e)] for b, e in zip(best, ends, strict=True)])
            new = np.unique(read[~known[read]])
            known[new] = True
            keys = lists[:, None] * len(self.ids) + new
            at = np.minimum(np.searchsorted(self.key, keys), len(self.key) - 1)
            held = self.key[at] == keys
            places = np.concatenate([places, new])
            scores = np.concatenate([scores, np.where(held, self.gain[at], 0).sum(axis=0)])
            seen[(self.position[at] + (bases[:-1] - starts)[:, None])[held]] = True
            kept = np.lexsort((self.ids[places], -scores))[:k]
            places, scores = places[kept], scores[kept]
            beyond = 0
            for i, (start, end) in enumerate(zip(starts, ends, strict=True)):
                ahead = seen[bases[i] + best[i] - start : bases[i + 1]]
                unseen = int(ahead.argmin()) if len(ahead) else 0
                best[i] = end if len(ahead) and ahead[unseen] else best[i] + unseen
                beyond += int(self.falling[best[i]]) if best[i] < end else 0
            kth = int(scores[-1]) if len(scores) == k else 0
            if beyond < max(kth, floor, 1):
                return places, scores
            step *= 2


def _searcher(items: list[tuple[int, list[str]]], weights: dict[str, int], n_docs: int, n_terms: int, k: int):
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids = [np.empty(0, np.int64)] * len(items)
        scores = [np.empty(0, np.int64)] * len(items)
        for batch in slices(batches, 1):
            impacts = _Impacts(batch.to_pylist()[0], weights, n_docs, n_terms)
            for i, (_, terms) in enumerate(items):
                floor = int(scores[i][-1]) if len(scores[i]) == k else 0
                places, found = impacts.best(terms, k, floor)
                both, points = np.concatenate([ids[i], impacts.ids[places]]), np.concatenate([scores[i], found])
                kept = np.lexsort((both, -points))[:k]
                ids[i], scores[i] = both[kept], points[kept]
        yield pa.RecordBatch.from_pydict({
            "item": pa.array(np.repeat(np.array([item for item, _ in items], np.int64), [len(x) for x in ids])),
            "doc": pa.array(np.concatenate(ids)),
            "score": pa.array(np.concatenate(scores)),
        })

    return search


def _document_counts(wanted: set[str]):
    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter = Counter()
        for batch in slices(batches, 1):
            sizes = np.diff(np.frombuffer(batch["ends"][0].as_buffer(), np.int64), prepend=0)
            held.update({t: int(n) for t, n in zip(batch["terms"][0].as_py(), sizes, strict=True) if t in wanted})
        yield pa.RecordBatch.from_pydict({"term": pa.array(held, pa.string()), "df": pa.array(held.values(), pa.int64())})

    return counted


def _blocks(items: DataFrame) -> Iterator[list[tuple[int, list[str]]]]:
    """The items with their terms, ``ITEMS_AT_ONCE`` at a time."""
    rows = items.groupBy("id").agg(F.collect_list("text").alias("texts")).toLocalIterator()
    while block := list(islice(rows, ITEMS_AT_ONCE)):
        yield [(r["id"], sorted({t.decode() for text in r["texts"] for t in terms_of(text)})) for r in block]


def search(segments: DataFrame, items: DataFrame, k: int = 10, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """The ``k`` best documents of ``segments`` for every row of ``items``.

    A document scores, for each distinct term of the item, the term's weight times
    its saturated frequency; rare terms weigh more, and long documents count for
    less.  Returns ``id_col``, ``rank`` (from 1), ``doc_id`` and ``score``, with equal
    scores by ascending id; documents without a common term are not listed.

    Items that share an id are one item with the terms of all their texts; those
    without an id or a term give no rows, nor does an empty table.  Documents that
    share an id are ranked separately.  Other columns are ignored.
    """
    totals = segments.agg(F.sum("n_docs"), F.sum("n_terms")).first()
    n_docs, n_terms = totals[0] or 0, totals[1] or 1
    asked = items.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    found = segments.sparkSession.createDataFrame([], "item long, doc long, score long")
    for block in _blocks(asked.filter("id IS NOT NULL")):
        wanted = {term for _, terms in block for term in terms}
        counts = segments.select("terms", "ends").mapInArrow(_document_counts(wanted), "term string, df long")
        weights = {
            r["term"]: math.floor(1000 * math.log((2 * n_docs + 2) / (2 * r["df"] + 1)))
            for r in counts.groupBy("term").agg(F.sum("df").alias("df")).collect()
        }
        searched = segments.mapInArrow(_searcher(block, weights, n_docs, n_terms, k), "item long, doc long, score long")
        found = found.union(settled(searched, "found"))
    rank: Column = F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc"))
    ranked = found.filter("score > 0").withColumn("rank", rank).filter(F.col("rank") <= k)
    return ranked.select(F.col("item").alias(id_col), "rank", F.col("doc").alias("doc_id"), "score")
