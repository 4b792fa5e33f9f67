"""Removal of passages that an earlier document already holds, byte by byte.

A byte goes if a string of ``SPAN`` bytes that covers it also starts in a
document with a smaller id.  Equal strings meet without a sort of the corpus:

1. The smallest hash of the ``GRAM``-byte strings inside a window is its anchor.
   Neighbouring windows mostly share one, and equal windows always do, so texts
   fall into stretches that can be compared anchor by anchor.
2. Only anchors found in several documents matter.  Packed hashes are counted by
   hash range, and each part of the corpus learns which of its anchors repeat.
3. Stretches with such anchors meet in buckets.  Each bucket builds a run-length
   Burrows-Wheeler index of its distinct stretches (see ``window_owners``), which
   gives the smallest document id for every window.

A part sends each distinct stretch once, however many documents hold it.  An
anchor with very many stretches, such as the edge of a passage that a third of
the documents quote, is cut into single windows, which spread over all buckets.
So is a stretch of more than ``SPAN`` windows, which only text that repeats itself
can have: it holds few different windows.
"""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SPAN = 50
GRAM = 16
PART_BYTES = 4 << 20  # text in one part
CHUNK = 1 << 18  # bytes hashed at a time
WIDE = 8000  # stretches of one anchor from which they are cut into windows; about a bucketful
BUCKETS_PER_PART = 8
LONG = 65535


def _mixed(values: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit hashes of 64-bit numbers, one to one."""
    values = (values ^ (values >> np.uint64(32))) * np.uint64(0x9E3779B97F4A7C15)
    return values ^ (values >> np.uint64(29))


BYTE_HASHES = _mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
BASE = 0x2545F4914F6CDD1D


def _anchors(data: np.ndarray) -> np.ndarray:
    """The anchor of every window of ``SPAN`` bytes in ``data``."""
    hashes, width = BYTE_HASHES[data], 1
    while width < GRAM:
        hashes = hashes[:-width] * np.uint64(pow(BASE, width, 1 << 64)) + hashes[width:]
        width *= 2
    least, width, grams = _mixed(hashes), 1, SPAN - GRAM + 1
    while width < grams:
        step = min(width, grams - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    return least


class Part:
    """The documents of one part in a fixed order, cut into stretches.

    ``starts``, ``counts`` and ``keys`` hold the first window, the number of
    windows and the anchor of each stretch.
    """

    def __init__(self, table: pa.Table):
        table = table.sort_by([("doc_id", "ascending"), ("text", "ascending")]).combine_chunks()
        self.ids = table["doc_id"].to_pylist()
        texts = table["text"].to_pylist()
        self.ends = np.cumsum([len(t) for t in texts], dtype=np.int64)
        self.raw = b"".join(texts)
        self.data = np.frombuffer(self.raw, np.uint8)
        whole = np.zeros(len(self.data) + 1, np.int8)  # 1 where a window lies inside one document
        for start, end, doc in zip([0, *self.ends[:-1]], self.ends, self.ids):
            if doc is not None and end - start >= SPAN:
                whole[start : end - SPAN + 1] = 1
        starts, keys = [np.empty(0, np.int64)], [np.empty(0, np.uint64)]
        before, inside = np.uint64(0), False
        for at in range(0, len(self.data) - SPAN + 1, CHUNK):
            anchors = _anchors(self.data[at : at + CHUNK + SPAN - 1])
            held = whole[at : at + len(anchors)].astype(bool)
            new = held & ((anchors != np.append(before, anchors[:-1])) | ~np.append(inside, held[:-1]))
            starts.append(np.flatnonzero(new) + at)
            keys.append(anchors[new])
            before, inside = anchors[-1], held[-1]
        self.starts, self.keys = np.concatenate(starts), _mixed(np.concatenate(keys))
        self.counts = np.add.reduceat(whole, self.starts, dtype=np.int64) if len(self.starts) else self.starts
        self.docs = np.searchsorted(self.ends, self.starts, side="right")

    def text(self, start: int, count: int) -> bytes:
        """The bytes under ``count`` windows from ``start``."""
        return self.raw[start : start + count + SPAN - 1]


def _rows(columns: dict[str, pa.DataType], rows: list[tuple]) -> pa.Table:
    return pa.table({name: pa.array([r[i] for r in rows], kind) for i, (name, kind) in enumerate(columns.items())})


ANCHOR_ROWS = {"part": pa.int64(), "range": pa.int64(), "keys": pa.binary(), "uses": pa.binary()}
STATE_ROWS = {"part": pa.int64(), "range": pa.int64(), "states": pa.binary()}
STRETCH_ROWS = {
    "bucket": pa.int64(), "part": pa.int64(), "starts": pa.binary(), "counts": pa.binary(),
    "owners": pa.binary(), "texts": pa.binary(),
}
OWNER_ROWS = {"part": pa.int64(), "starts": pa.binary(), "counts": pa.binary(), "owners": pa.binary()}


def _range_bounds(keys: np.ndarray, bits: int) -> np.ndarray:
    """Where each of ``2 ** bits`` hash ranges begins in sorted ``keys``, and the end."""
    edges = np.arange(1 << bits, dtype=np.uint64) << np.uint64(64 - bits)
    return np.append(np.searchsorted(keys, edges), len(keys))


def _list_anchors(table: pa.Table, bits: int) -> pa.Table:
    """The distinct anchors of a part by hash range.  ``uses`` is 0 for an anchor
    of one document, else its number of stretches, and ``LONG`` for an anchor with
    a stretch of more than ``SPAN`` windows."""
    part = Part(table)
    keys, first, counts = np.unique(part.keys, return_index=True, return_counts=True)
    last = len(part.keys) - 1 - np.unique(part.keys[::-1], return_index=True)[1]
    ids = np.array([-1 if i is None else i for i in part.ids], np.int64)
    several = ids[part.docs[first]] != ids[part.docs[last]]
    uses = np.where(several, np.minimum(counts, LONG - 1), 0).astype(np.uint16)
    uses[np.searchsorted(keys, part.keys[part.counts > SPAN])] = LONG
    bounds, number = _range_bounds(keys, bits), table["part"][0].as_py()
    return _rows(ANCHOR_ROWS, [
        (number, r, keys[a:b].tobytes(), uses[a:b].tobytes())
        for r, (a, b) in enumerate(zip(bounds[:-1], bounds[1:])) if a < b
    ])


def _judge_anchors(table: pa.Table, wide: int) -> pa.Table:
    """For each part's anchors in one range: 0 if only one document has it, 2 if
    it has more than ``wide`` stretches or a long one, else 1."""
    lists = [np.frombuffer(k, np.uint64) for k in table["keys"].to_pylist()]
    uses = np.frombuffer(b"".join(table["uses"].to_pylist()), np.uint16)
    _, which, parts = np.unique(np.concatenate(lists), return_inverse=True, return_counts=True)
    total = np.bincount(which, np.maximum(uses, 1))
    repeated = (parts > 1) | (np.bincount(which, uses) > 0)
    states = np.where(repeated, np.where(total > min(wide, LONG - 1), 2, 1), 0).astype(np.uint8)[which]
    ends = np.cumsum([len(k) for k in lists])
    pieces = [s.tobytes() for s in np.split(states, ends[:-1])]
    return _rows(STATE_ROWS, list(zip(table["part"].to_pylist(), table["range"].to_pylist(), pieces)))


def _send_stretches(table: pa.Table, states: pa.Table, bits: int, buckets: int) -> pa.Table:
    """The distinct stretches of a part whose anchors repeat, packed by bucket."""
    if not table.num_rows or not states.num_rows:
        return _rows(STRETCH_ROWS, [])
    part = Part(table)
    keys, which = np.unique(part.keys, return_inverse=True)
    bounds, state = _range_bounds(keys, bits), np.zeros(len(keys), np.uint8)
    for r, found in zip(states["range"].to_pylist(), states["states"].to_pylist()):
        state[bounds[r] : bounds[r + 1]] = np.frombuffer(found, np.uint8)
    state = state[which]
    seen, packed = set(), {}

    def send(start: int, count: int, doc: int, bucket: int | None = None) -> None:
        text = part.text(start, count)
        if text not in seen:  # documents ascend by id, so the first one owns the text
            seen.add(text)
            bucket = zlib.crc32(text) % buckets if bucket is None else bucket
            packed.setdefault(bucket, []).append((start, count, part.ids[doc], text))

    chosen = np.flatnonzero(state)
    columns = (part.starts, part.counts, part.docs, state, part.keys % np.uint64(buckets))
    for start, count, doc, kind, bucket in zip(*(c[chosen].tolist() for c in columns)):
        if kind == 1:
            send(start, count, doc, bucket)
        else:
            for at in range(start, start + count):
                send(at, 1, doc)
    number = table["part"][0].as_py()
    return _rows(STRETCH_ROWS, [
        (bucket, number, *(np.array(c, np.int64).tobytes() for c in (starts, counts, owners)),
         pa.compress(b"".join(texts), codec="zstd", asbytes=True))
        for bucket, (starts, counts, owners, texts) in ((b, zip(*rows)) for b, rows in packed.items())
    ])


def _suffix_order(symbols: np.ndarray) -> np.ndarray:
    """The suffixes of ``symbols`` (0 to 256) in ascending order.

    Prefix doubling: after the first sort, only suffixes that still tie are
    sorted again, by the rank of what follows their equal prefix.
    """
    n, width = len(symbols), 7
    padded = np.append(symbols.astype(np.int64), np.zeros(width, np.int64))
    key = np.zeros(n, np.int64)
    for i in range(width):
        key = (key << 9) | padded[i : i + n]
    order = np.argsort(key)
    key, slots = key[order], np.arange(n)
    rank = np.zeros(n + 1, np.int64)  # of a group: its first place, from 1; the end of the text ranks 0
    while True:
        first = np.append(True, key[1:] != key[:-1])
        rank[order[slots]] = np.maximum.accumulate(np.where(first, slots, 0)) + 1
        slots = slots[~(first & np.append(first[1:], True))]
        if not len(slots):
            return order
        tied = order[slots]
        key = rank[tied] * (n + 1) + rank[np.minimum(tied + width, n)]
        again = np.argsort(key)
        order[slots], key = tied[again], key[again]
        width *= 2


def _common_lengths(symbols: np.ndarray, left: np.ndarray, right: np.ndarray, block: int = 32) -> np.ndarray:
    """How many symbols the suffixes at ``left`` and ``right`` share, pair by pair."""
    views = np.lib.stride_tricks.sliding_window_view(np.append(symbols, np.full(block, 300, np.uint16)), block)
    lengths = np.zeros(len(left), np.int64)
    for at in range(0, len(left), CHUNK):
        active = np.arange(at, min(at + CHUNK, len(left)))
        while len(active):
            differ = views[left[active] + lengths[active]] != views[right[active] + lengths[active]]
            ended = differ.any(axis=1)
            lengths[active] += np.where(ended, differ.argmax(axis=1), block)
            active = active[~ended]
    return lengths


def window_owners(texts: list[bytes], owners: np.ndarray) -> np.ndarray:
    """The smallest owner of each window of ``SPAN`` bytes, over all texts that hold it.

    The result has one entry for each byte of each text and one for its end;
    only those where a window starts have a meaning.

    Within a run of the Burrows-Wheeler transform, a suffix shares one symbol
    less with its neighbour than the suffix one place earlier in the text does.
    So texts are compared at the ends of runs only, and the other matching
    statistics follow in one pass along the text.
    """
    symbols = np.frombuffer(b"\0".join(texts) + b"\0", np.uint8).astype(np.uint16) + 1
    sizes = np.array([len(t) + 1 for t in texts])
    symbols[np.cumsum(sizes) - 1] = 0
    order = _suffix_order(symbols)
    transform = np.where(order > 0, symbols[order - 1], 301)
    heads = np.flatnonzero(np.append(True, transform[1:] != transform[:-1]))
    shared = np.zeros(len(heads), np.int64)
    shared[1:] = _common_lengths(symbols, order[heads[1:] - 1], order[heads[1:]])

    sampled = np.full(len(symbols), -1)
    sampled[order[heads]] = shared
    places = np.flatnonzero(sampled >= 0)
    shared = sampled[places]
    gaps = np.diff(np.append(places, len(symbols)))
    matching = np.repeat(shared + places, gaps) - np.arange(len(symbols))

    groups = np.flatnonzero(np.append(True, matching[order[1:]] < SPAN))
    least = np.minimum.reduceat(np.repeat(owners, sizes)[order], groups)
    result = np.empty(len(symbols), np.int64)
    result[order] = np.repeat(least, np.diff(np.append(groups, len(symbols))))
    return result


def _find_owners(table: pa.Table) -> pa.Table:
    """The owner of every window in one bucket, sent back to the parts that hold it."""
    held, rows = {}, []
    for row in table.to_pylist():
        counts, owners = np.frombuffer(row["counts"], np.int64), np.frombuffer(row["owners"], np.int64)
        size = int(counts.sum()) + len(counts) * (SPAN - 1)
        packed, texts, at = pa.decompress(row["texts"], size, codec="zstd", asbytes=True), [], 0
        for count, owner in zip(counts.tolist(), owners.tolist()):
            text = packed[at : at + count + SPAN - 1]
            at += len(text)
            held[text] = min(owner, held.get(text, owner))
            texts.append(text)
        rows.append((row["part"], row["starts"], row["counts"], texts))
    found = window_owners(list(held), np.array(list(held.values()), np.int64))
    place, at = {}, 0
    for text in held:
        place[text] = at
        at += len(text) + 1
    return _rows(OWNER_ROWS, [
        (part, starts, counts, b"".join(found[place[t] : place[t] + len(t) - SPAN + 1].tobytes() for t in texts))
        for part, starts, counts, texts in rows
    ])


def _cut_part(table: pa.Table, answers: pa.Table) -> pa.Table:
    """The documents of a part without the bytes that earlier documents hold."""
    part, known, asked = Part(table), {}, []
    for row in answers.to_pylist():
        starts, counts = np.frombuffer(row["starts"], np.int64), np.frombuffer(row["counts"], np.int64)
        asked.append(starts)
        owners = np.split(np.frombuffer(row["owners"], np.int64), np.cumsum(counts)[:-1])
        known.update((part.text(s, c), o) for s, c, o in zip(starts.tolist(), counts.tolist(), owners))
    repeated = np.zeros(len(part.data) + 1, bool)
    if asked:
        keys = part.keys[np.searchsorted(part.starts, np.concatenate(asked), side="right") - 1]
        chosen = np.flatnonzero(np.isin(part.keys, keys))
        for start, count, doc in zip(*(c[chosen].tolist() for c in (part.starts, part.counts, part.docs))):
            owners = known.get(part.text(start, count))
            if owners is None:  # sent window by window
                owners = np.array([known[part.text(at, 1)][0] for at in range(start, start + count)])
            repeated[start : start + count] = owners < part.ids[doc]
    sums = np.cumsum(repeated[:-1], dtype=np.int64)
    covered = sums > np.append(np.zeros(min(SPAN, len(sums)), np.int64), sums[:-SPAN])
    docs = []
    for doc, start, end in zip(part.ids, [0, *part.ends[:-1]], part.ends):
        gone = covered[start:end]
        edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]]).astype(np.int8))).tolist()
        kept = part.data[start:end][~gone].tobytes()
        docs.append((doc, end - start, [{"start": a, "end": b} for a, b in zip(edges[::2], edges[1::2])], kept))
    spans = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    return _rows({"doc_id": pa.int64(), "n_bytes": pa.int64(), "spans": spans, "kept": pa.binary()}, docs)


def drop_repeated_passages(docs: DataFrame, part_bytes: int = PART_BYTES, wide: int = WIDE) -> DataFrame:
    """``doc_id``, ``n_bytes``, removed ``spans`` and ``kept`` bytes of every document.

    Offsets count bytes of the UTF-8 text from 0, ``end`` excluded.  ``kept`` is
    binary, since a cut may fall inside a character.  Null texts count as empty.
    A document without an id keeps everything and takes nothing from others, and
    rows that share an id take nothing from each other.  Texts under ``SPAN``
    bytes stay whole, and an empty table gives an empty one.  Other columns of
    ``docs`` are ignored.  ``part_bytes`` and ``wide`` change the division of the
    work, not the result.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    size = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    parts = size // part_bytes + 1
    bits, buckets = max(1, (parts // 16).bit_length()), parts * BUCKETS_PER_PART
    # All three steps over the texts read this one shuffle.
    grouped = texts.withColumn("part", F.pmod(F.xxhash64("doc_id"), F.lit(parts))).groupBy("part")
    anchors = grouped.applyInArrow(
        lambda table: _list_anchors(table, bits), "part long, range long, keys binary, uses binary"
    )
    states = anchors.groupBy("range").applyInArrow(
        lambda table: _judge_anchors(table, wide), "part long, range long, states binary"
    )
    stretches = grouped.cogroup(states.groupBy("part")).applyInArrow(
        lambda table, found: _send_stretches(table, found, bits, buckets),
        "bucket long, part long, starts binary, counts binary, owners binary, texts binary",
    )
    owners = stretches.groupBy("bucket").applyInArrow(
        _find_owners, "part long, starts binary, counts binary, owners binary"
    )
    return grouped.cogroup(owners.groupBy("part")).applyInArrow(
        _cut_part, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary"
    )
