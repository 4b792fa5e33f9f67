"""Language-model scores by online logistic context mixing.

Texts are predicted byte by byte, and each byte as a path of yes-no decisions in
a code tree in which frequent bytes have short paths.  For each decision there
are several predictors.  One stands for each length of the preceding context, with
the context hashed to a slot that counted the answers in the training texts.
Another follows the text itself: where the last bytes stood before in it, the byte
that came next is expected again.  The predictions are added in the logistic domain
with weights; which set of weights applies depends on how long the text has repeated
itself.

While a text is read, its own weights follow what predicted it
well so far, every few dozen bytes.  A last step refines the mixed prediction: each
text also learns how far to trust it.  The bits of all decisions give the
probability of the text.

A plain word model stands beside it: smoothed relative frequencies of words.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import settled, slices

ORDERS = (2, 3, 5)  # bytes of context
SLOT_BITS = 20
END = 255  # never part of UTF-8; ends each text and stands before it
STEP = 32  # bytes between two updates of the weights, more once a text is long
TOGETHER = 1 << 19  # bytes of the texts that are read side by side
COUNTED = 1 << 15  # bytes whose contexts are counted at once, few enough for a processor's cache
REPEATED = 6  # bytes that must stand earlier in a text for it to predict itself
GATES = 3  # sets of weights: for text that repeats nothing, a little, or a long passage of its own
START_WEIGHT = 0.4  # of each predictor, until a text has shown what suits it
BRAKE = 60  # decisions that an update counts for more than it saw, so that few of them change little
SLICE = 1 << 15  # counters sent in one row


def folded(text: str | None) -> bytes:
    """A text in UTF-8 with A-Z in lower case."""
    return (text or "").encode().lower()


@dataclass
class ByteCode:
    """A code tree: for each byte the nodes on its path and the turns taken there."""

    sizes: np.ndarray
    starts: np.ndarray
    steps: np.ndarray  # node * 2 + turn

    @classmethod
    def built(cls, frequencies: np.ndarray) -> ByteCode:
        waiting = [(int(n) + 1, byte, [byte]) for byte, n in enumerate(frequencies)]
        heapq.heapify(waiting)
        paths: list[list[int]] = [[] for _ in range(256)]
        for node in range(255):
            low, high = heapq.heappop(waiting), heapq.heappop(waiting)
            for turn, (_, _, held) in enumerate((low, high)):
                for byte in held:
                    paths[byte].append(node * 2 + turn)
            heapq.heappush(waiting, (low[0] + high[0], 256 + node, low[2] + high[2]))
        sizes = np.array([len(x) for x in paths])
        return cls(sizes, np.cumsum(sizes) - sizes, np.array([x for p in paths for x in reversed(p)], np.uint32))

    def decisions(self, data: np.ndarray, places: np.ndarray, expected: np.ndarray | None = None) -> Decisions:
        """The decisions for the bytes at ``places`` of ``data``."""
        own = data[places]
        sizes = self.sizes[own]
        ends = np.cumsum(sizes)
        byte = np.repeat(np.arange(len(own)), sizes)
        number = np.arange(len(byte))
        steps = self.steps.take((self.starts[own] - ends + sizes).take(byte, mode="clip") + number, mode="clip")
        nodes = (steps >> np.uint32(1)) * np.uint32(0x85EBCA6B)
        context, slots = np.zeros(len(own), np.uint32), []
        for back in range(1, max(ORDERS) + 1):
            context = (context + data[places - back] + np.uint32(1)) * np.uint32(0x9E3779B1)
            context ^= context >> np.uint32(15)
            if back in ORDERS:
                mixed = (context.take(byte, mode="clip") ^ nodes) * np.uint32(0xC2B2AE35)
                slots.append(mixed >> np.uint32(32 - SLOT_BITS))
        right = None
        if expected is not None:
            # Nodes have one depth each, so beyond the end of the expected byte's path none is equal.
            # Steps at one node differ in the last bit, the turn.
            others = self.steps.take((self.starts[expected] - ends + sizes).take(byte, mode="clip") + number, mode="clip") ^ steps
            right = np.subtract(others == 0, others == 1, dtype=np.float32)
        return Decisions(slots, steps & np.uint32(1), byte, ends, right)


@dataclass
class Decisions:
    """Yes-no decisions: their slots for each context length, the turns taken, the
    number of the byte that each belongs to, where each byte's decisions end, and
    whether an expected byte has the same turn (1), the other one (-1) or neither."""

    slots: list[np.ndarray]
    turns: np.ndarray
    byte: np.ndarray
    ends: np.ndarray
    right: np.ndarray | None


_SURE = np.log2(np.arange(2, 65)).astype(np.float32)  # by how many bytes in a row continued a repeat
_BEFORE = bytes([END]) * REPEATED


class SideBySide:
    """Texts that are read together, the longest first, each with its end."""

    def __init__(self, texts: list[bytes]):
        self.order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        self.sizes = np.array([len(texts[i]) + 1 for i in self.order])
        self.data = np.frombuffer(b"".join([_BEFORE + texts[i] + _BEFORE[:1] for i in self.order]), np.uint8)
        self.firsts = np.cumsum(self.sizes + len(_BEFORE)) - self.sizes

    def places(self, start: int, end: int) -> tuple[np.ndarray, np.ndarray]:
        """Where bytes ``start`` to ``end`` of each text stand, and how many each text has of them."""
        reached = np.searchsorted(-self.sizes, -start)
        lengths = np.minimum(self.sizes[:reached], end) - start
        shifts = self.firsts[:reached] + start - np.cumsum(lengths) + lengths
        return np.repeat(shifts, lengths) + np.arange(lengths.sum()), lengths

    def repeats(self) -> tuple[np.ndarray, np.ndarray]:
        """For each byte the one that followed when the bytes before it last stood in
        the same text, and how sure that is (0: they never did).

        A text longer than ``TOGETHER`` bytes looks back within pieces of that size.
        """
        follower, strength = np.zeros(len(self.data), np.uint8), np.zeros(len(self.data), np.float32)
        owner = np.zeros(len(self.data), np.uint64)
        owner[self.firsts - len(_BEFORE)] = 1
        owner = np.cumsum(owner, out=owner)
        for start in range(0, len(self.data), 2 * TOGETHER):
            data = self.data[start : start + 2 * TOGETHER].astype(np.uint64)
            if len(data) <= REPEATED:
                continue
            bits, size = np.uint64(len(data).bit_length()), len(data) - REPEATED
            pairs = data[:-1] << np.uint64(8) | data[1:]
            last = pairs[:size] << np.uint64(32) | pairs[2 : 2 + size] << np.uint64(16) | pairs[4 : 4 + size]
            last = (last + (owner[start + REPEATED : start + len(data)] << np.uint64(48))) * np.uint64(0x9E3779B97F4A7C15)
            # Sorted by hash and then by place, so that equal neighbours are successive occurrences.
            keys = np.sort((last >> bits << bits) | np.arange(REPEATED, len(data), dtype=np.uint64))
            at = (keys & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)
            same = np.flatnonzero(keys[1:] >> bits == keys[:-1] >> bits)
            before = np.zeros(len(data), np.int64)
            before[at[same + 1]] = at[same]
            before[1:][data[:-1] == END] = 0  # nothing precedes the first byte of a text
            number = np.arange(len(data))
            broken = np.ones(len(data), bool)
            broken[1:] = (before[1:] != before[:-1] + 1) | (before[:-1] == 0)
            run = number - np.maximum.accumulate(np.where(broken, number, 0))
            follower[start : start + len(data)] = self.data[start + before]
            strength[start : start + len(data)] = _SURE.take(run, mode="clip") * (before > 0)
        return follower, strength


def _groups(texts: Iterable[bytes], most: int = TOGETHER) -> Iterator[list[bytes]]:
    """The texts in their order, in groups of about ``most`` bytes; a longer text stands alone."""
    group, size = [], 0
    for text in texts:
        if group and size + len(text) > most:
            yield group
            group, size = [], 0
        group.append(text)
        size += len(text) + len(_BEFORE) + 1
    if group:
        yield group


def _stretches(longest: int) -> Iterator[tuple[int, int]]:
    """Where reading stops to learn: every ``STEP`` bytes, later after each further 32nd of the text so far."""
    start = 0
    while start < longest:
        end = start + min(max(STEP, start // 32), 1 << 14)
        yield start, end
        start = end


def _count_contexts(code: ByteCode, texts: Iterable[bytes]) -> np.ndarray:
    """How often each slot saw each turn: ``[context length, slot * 2 + turn]``."""
    counts = np.zeros((len(ORDERS), 2 << SLOT_BITS), np.uint32)
    for group in _groups(texts, COUNTED):
        side = SideBySide(group)
        for start in range(0, side.sizes[0], COUNTED):
            found = code.decisions(side.data, side.places(start, start + COUNTED)[0])
            for own, slots in zip(counts, found.slots, strict=True):
                np.add.at(own, (slots << np.uint32(1) | found.turns).astype(np.intp), np.uint32(1))
    return counts


def _missed(logits: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The loss (natural logarithm) and the probability left for the wrong turn, from the logits of the right one."""
    odds = np.exp(-np.maximum(logits, np.float32(-16)))
    total = 1 + odds
    return np.log(total), odds / total


@dataclass
class MixingModel:
    """The code tree, and the logit that each slot predicts for each context length."""

    code: ByteCode
    logits: np.ndarray

    def bits(self, texts: Iterable[bytes]) -> list[float]:
        """Bits that the model needs for each text and its end."""
        return [x for group in _groups(texts) for x in self._read(group)]

    def _read(self, texts: list[bytes]) -> list[float]:
        side = SideBySide(texts)
        follower, strength = side.repeats()
        loss = np.zeros(len(texts))
        weights = np.full((len(ORDERS) + 1, GATES * len(texts)), START_WEIGHT, np.float32)
        trust = np.ones(len(texts), np.float32)
        for start, end in _stretches(side.sizes[0]):
            places, lengths = side.places(start, end)
            sure = strength[places]
            sets = np.repeat(np.arange(0, GATES * len(lengths), GATES), lengths) + (sure > 0) + (sure > 4)
            # Between two updates the order is free, so bytes with the same set of weights come together.
            order = np.argsort(sets.astype(np.min_scalar_type(GATES * len(lengths))), kind="stable")
            places, sets = places[order], sets[order]
            found = self.code.decisions(side.data, places, follower[places])
            last = np.flatnonzero(np.diff(sets, append=-1))
            ends, sets = found.ends[last], sets[last]
            decided, owner = np.diff(ends, prepend=0), sets // GATES
            firsts = ends - decided
            signs = 2 * found.turns.astype(np.float32) - 1
            inputs = [logits.take(slots.astype(np.intp), mode="clip") for logits, slots in zip(self.logits, found.slots, strict=True)]
            mixed = np.zeros(len(signs), np.float32)
            for own, x in zip(weights, inputs, strict=False):
                mixed += np.repeat(own[sets], decided) * x
            mixed *= signs
            repeated = found.right * strength[places].take(found.byte, mode="clip")
            mixed += np.repeat(weights[-1][sets], decided) * repeated
            lost, missed = _missed(mixed * np.repeat(trust[owner], decided))
            loss += np.bincount(owner, np.add.reduceat(lost, firsts), len(texts))
            learned = np.bincount(owner, np.add.reduceat(missed * mixed, firsts), len(texts))
            weights[-1][sets] += np.add.reduceat(missed * repeated, firsts) / (decided + BRAKE)
            missed *= signs
            for own, x in zip(weights, inputs, strict=False):
                own[sets] += np.add.reduceat(missed * x, firsts) / (decided + BRAKE)
            trust = np.clip(trust + learned / (4 * (np.bincount(owner, decided, len(texts)) + BRAKE)), 0.5, 2).astype(np.float32)
        bits = np.empty(len(texts))
        bits[side.order] = loss / np.log(2)
        return bits.tolist()


def train_mixing(texts: DataFrame, frequencies: np.ndarray, prior: float = 0.4) -> MixingModel:
    """Counts the contexts of every row of ``texts`` (``id``, ``text``).

    Each task counts its own rows; the counters are then added up in slices.
    """
    code = ByteCode.built(frequencies)
    shared = texts.sparkSession.sparkContext.broadcast(code)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (folded(x) for batch in slices(batches) for x in batch["text"].to_pylist())
        parts = _count_contexts(shared.value, rows).reshape(-1, SLICE)
        for number, part in enumerate(parts):
            if part.any():
                yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "counts": [part.astype("<u8").tobytes()]})

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for number, part in zip(batch["slice"].to_pylist(), batch["counts"].to_pylist(), strict=True):
                sums[number] = sums.get(number, 0) + np.frombuffer(part, "<u8")
        for number, part in sums.items():
            yield pa.RecordBatch.from_pydict({"slice": pa.array([number], pa.int32()), "counts": [part.tobytes()]})

    kinds = "slice int, counts binary"
    counts = np.zeros((len(ORDERS) * (2 << SLOT_BITS)) // SLICE * SLICE, np.float32).reshape(-1, SLICE)
    for row in texts.mapInArrow(counted, kinds).repartition("slice").mapInArrow(added, kinds).toLocalIterator():
        counts[row["slice"]] = np.frombuffer(row["counts"], "<u8")
    counts = counts.reshape(len(ORDERS), -1)
    return MixingModel(code, np.log((counts[:, 1::2] + np.float32(prior)) / (counts[:, ::2] + np.float32(prior))))


def count_words(texts: DataFrame, most: int = 500_000) -> DataFrame:
    """Rows ``(word, count)`` over all ``texts``; a null word is the end of a text."""

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter = Counter()
        for batch in slices(batches):
            found[None] += batch.num_rows
            for text in batch["text"].to_pylist():
                found.update(folded(text).split())
            if len(found) > most:
                yield packed(found)
                found = Counter()
        yield packed(found)

    def packed(found: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array(found.keys(), pa.binary()), pa.array(found.values(), pa.int64())], ["word", "count"]
        )

    return texts.mapInArrow(counted, "word binary, count long").groupBy("word").agg(F.sum("count").alias("count")).filter("count > 0")


def _byte_frequencies(counts: DataFrame) -> np.ndarray:
    """How often each byte stands in the counted words, with a space after each word."""

    def added(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(256)
        for batch in batches:
            words = [bytes([END]) if x is None else x + b" " for x in batch["word"].to_pylist()]
            times = np.repeat(batch["count"].to_numpy(), [len(x) for x in words])
            total += np.bincount(np.frombuffer(b"".join(words), np.uint8), times, 256)
        yield pa.RecordBatch.from_pydict({"byte": pa.array(range(256), pa.int32()), "count": total})

    summed = counts.mapInArrow(added, "byte int, count double").groupBy("byte").agg(F.sum("count").alias("count"))
    frequencies = np.zeros(256)
    for row in summed.collect():
        frequencies[row["byte"]] = row["count"]
    return frequencies


def _common_words(counts: DataFrame, most: int) -> DataFrame:
    """Rows ``(word, log10(count + 1))`` of the most common words, at most ``most`` of them.

    A histogram of the counts, with a few hundred bars at most, tells from which
    count on there are few enough.
    """
    words = counts.filter("word IS NOT NULL").withColumn("bar", F.floor(16 * F.log2("count")))
    room, lowest = most, None
    for bar, size in sorted(words.groupBy("bar").count().collect(), reverse=True):
        room -= size
        if room < 0:
            break
        lowest = bar
    return words.filter(F.col("bar") >= F.lit(lowest)).select("word", F.log10(F.col("count") + 1))


def score_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", frequent: int = 200_000
) -> DataFrame:
    """Scores every text with models trained on the rows that are not ``held_out``.

    Returns ``id_col``, ``held_out``, ``n_tokens`` (words and one end),
    ``n_known`` (those seen in training), ``train_tokens``, ``base_score`` (log10
    probability by word frequencies), ``score`` (by context mixing) and
    ``bits_per_byte``.  Null texts count as empty.  Repeated rows count and are
    scored each; a null ``held_out`` counts as false.

    Counts of at most ``frequent`` of the most common words reach every task; all
    other words of a text meet their counts in a join.
    """
    texts = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"),
        F.coalesce(held_out, F.lit(False)).alias("held_out"),
    )
    training = texts.filter("NOT held_out").select("id", "text")
    counts = settled(count_words(training), "word-counts")
    totals = counts.agg(F.coalesce(F.sum("count"), F.lit(0)).alias("n"), F.count("*").alias("v")).first()
    train_tokens, vocabulary = totals["n"], totals["v"]
    ends = (counts.filter("word IS NULL").first() or {"count": 0})["count"]
    known = {bytes(word): log for word, log in _common_words(counts, frequent).collect()}
    model = train_mixing(training, _byte_frequencies(counts))
    shared = docs.sparkSession.sparkContext.broadcast((known, model))

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        logs, mixing = shared.value
        for batch in slices(batches):
            n_tokens, sums, sizes = [], [], []
            offsets, words, times = [0], [], []
            texts = [folded(x) for x in batch["text"].to_pylist()]
            bits = mixing.bits(texts)
            for text in texts:
                own = text.split()
                found = list(map(logs.get, own))
                rare = Counter([x for x, log in zip(own, found, strict=True) if log is None])
                words += rare
                times += rare.values()
                offsets.append(len(words))
                n_tokens.append(len(own) + 1)
                sums.append(sum([log for log in found if log is not None] if rare else found))
                sizes.append(len(text) + 1)
            pairs = pa.StructArray.from_arrays([pa.array(words, pa.binary()), pa.array(times, pa.int64())], ["word", "times"])
            yield batch.select(["row", "id", "held_out"]).append_column("n_tokens", pa.array(n_tokens, pa.int64())).append_column(
                "logs", pa.array(sums, pa.float64())
            ).append_column("bits", pa.array(bits, pa.float64())).append_column(
                "bytes", pa.array(sizes, pa.int64())
            ).append_column("rare", pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pairs))

    kind = texts.schema["id"].dataType.simpleString()
    scores = settled(
        texts.withColumn("row", F.monotonically_increasing_id()).mapInArrow(
            scored,
            f"row long, id {kind}, held_out boolean, n_tokens long, logs double, bits double, bytes long, "
            "rare array<struct<word: binary, times: long>>",
        ),
        "text-scores",
    )
    rare = (
        scores.select("row", F.explode("rare").alias("x")).select("row", "x.word", "x.times")
        .join(counts, "word", "left")
        .groupBy("row").agg(
            F.sum(F.col("times") * F.log10(F.coalesce("count", F.lit(0)) + 1)).alias("rare_logs"),
            F.sum(F.when(F.col("count").isNull(), F.col("times")).otherwise(0)).alias("unknown"),
        )
    )
    size = float(np.log10(train_tokens + vocabulary + 1))
    return scores.drop("rare").join(rare, "row", "left").select(
        F.col("id").alias(id_col),
        "held_out",
        "n_tokens",
        (F.col("n_tokens") - F.coalesce("unknown", F.lit(0)) - F.lit(0 if ends else 1)).alias("n_known"),
        F.lit(train_tokens).cast("long").alias("train_tokens"),
        (F.col("logs") + F.coalesce("rare_logs", F.lit(0.0)) + F.lit(float(np.log10(ends + 1))) - F.col("n_tokens") * size).alias("base_score"),
        (-F.col("bits") * float(np.log10(2))).alias("score"),
        (F.col("bits") / F.col("bytes")).alias("bits_per_byte"),
    )
