"""Byte-level BPE with a tokenisation automaton.

The merges of a vocabulary are compiled, in their order, into an automaton over
tokens.  It starts with one state and an arc for every byte.  Each merge adds a
gadget: the arc of the merged token replaces the path of its two parts.  In the
finished automaton exactly one path spells any given word, and its arcs are the
word's tokens.  Encoding follows that path through tables; decoding emits the
labels of the arcs.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import slices

#: How byte-level vocabularies split a text into words before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_WORDS = 300_000


def byte_letters() -> dict[str, int]:
    """The letter that vocabulary files write for each byte: printable bytes
    stand for themselves, the others follow from code point 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


@dataclass
class MergeAutomaton:
    """Transition tables of the automaton.

    The state after a token has an arc for every token that may follow it.
    Almost all states share almost all arcs, so the tables hold the gadgets:
    ``closed`` has the step at which a merge closed the second token's arc after
    the first, ``opened`` the step at which a token's arc came into being, and
    ``first`` and ``second`` the path that it replaced.
    """

    labels: list[bytes]
    special: dict[str, int]
    closed: dict[tuple[int, int], int] = field(default_factory=dict)
    opened: dict[int, int] = field(default_factory=dict)
    first: dict[int, int] = field(default_factory=dict)
    second: dict[int, int] = field(default_factory=dict)
    #: (node of the label tree, byte) -> node, and the token that ends at a node
    tree: dict[int, int] = field(default_factory=dict)
    ends: dict[int, int] = field(default_factory=dict)
    widest: int = 0  # bytes of the longest label
    #: answers of ``follows``, and words with their ids, each in two generations
    arcs: dict[int, bool] = field(default_factory=dict)
    known: dict[str, bytes] = field(default_factory=dict)
    older: dict[str, bytes] = field(default_factory=dict)

    @classmethod
    def compiled(cls, vocabulary: dict) -> MergeAutomaton:
        """The automaton of a parsed ``tokenizer.json`` with a byte-level BPE model."""
        letters = byte_letters()
        model, special = vocabulary["model"], {x["content"]: x["id"] for x in vocabulary.get("added_tokens", [])}
        ids = model["vocab"]
        labels = [b""] * (1 + max([*ids.values(), *special.values()]))
        for text, number in ids.items():
            if text not in special:
                labels[number] = bytes(letters[x] for x in text)
        for text, number in special.items():
            labels[number] = text.encode()
        made = cls(labels, special, widest=max(map(len, labels)))
        for text, number in ids.items():
            if len(text) == 1:
                made._open(number, 0)
        for step, merge in enumerate(model["merges"], 1):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            made._add_gadget(ids[left], ids[right], ids[left + right], step)
        return made

    def _open(self, token: int, step: int) -> None:
        self.opened[token] = step
        node = 0
        for byte in self.labels[token]:
            node = self.tree.setdefault(node << 8 | byte, len(self.tree) + 1)
        self.ends[node] = token

    def _add_gadget(self, left: int, right: int, merged: int, step: int) -> None:
        self.closed[left, right] = step
        if merged not in self.opened:
            self.first[merged], self.second[merged] = left, right
            self._open(merged, step)

    def follows(self, left: int, right: int) -> bool:
        """Whether the state after ``left`` has an arc for ``right``.

        An arc is there unless a merge closed it, and it was made only if the
        arcs that it replaced were there at that step; so the check goes back
        through the gadgets, the latest first.
        """
        before = len(self.closed) + 2
        while True:
            if self.closed.get((left, right), before) < before:
                return False
            made_left, made_right = self.opened[left], self.opened[right]
            if not made_left and not made_right:
                return True
            if made_left > made_right:
                before, left = made_left, self.second[left]
            else:  # within one step the leftmost pair merges first
                before, right = made_right + 1, self.first[right]

    def _longest(self, word: bytes, start: int) -> list[int]:
        """Tokens whose labels begin at ``start``, the longest last."""
        found, node, tree, ends = [], 0, self.tree, self.ends
        for byte in word[start : start + self.widest]:
            node = tree.get(node << 8 | byte)
            if node is None:
                break
            if node in ends:
                found.append(ends[node])
        return found

    def path(self, word: bytes) -> list[int]:
        """The tokens of the one path that spells ``word``."""
        labels, arcs, size = self.labels, self.arcs, len(word)
        tokens, choices, place, failed = [], [self._longest(word, 0)], 0, set()
        while place < size:
            left, choice = tokens[-1] if tokens else None, choices[-1]
            while choice:
                right = choice.pop()
                if left is not None:
                    arc = left << 32 | right
                    if arc not in arcs:
                        arcs[arc] = self.follows(left, right)
                    if not arcs[arc]:
                        continue
                onward = place + len(labels[right])
                if failed and (onward, right) in failed:
                    continue
                tokens.append(right)
                place = onward
                if place < size:
                    choices.append(self._longest(word, place))
                break
            else:
                choices.pop()
                failed.add((place, left))
                place -= len(labels[tokens.pop()])
        return tokens

    def _word(self, word: str) -> bytes:
        """A word's ids as little-endian 32-bit numbers, remembered for its next use."""
        packed = self.older.get(word)
        if packed is None:
            tokens = self.path(word.encode())
            packed = pack(f"<{len(tokens)}I", *tokens)
        if len(word) <= 64:
            if len(self.known) >= CACHED_WORDS:
                self.known, self.older = {}, self.known
            if len(self.arcs) >= 10 * CACHED_WORDS:
                self.arcs.clear()
            self.known[word] = packed
        return packed

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` as little-endian unsigned 32-bit numbers."""
        if any(x in text for x in self.special):
            parts = regex.split("(" + "|".join(map(regex.escape, self.special)) + ")", text)
            return b"".join(
                np.array([self.special[x]], "<u4").tobytes() if x in self.special else self.encode(x) for x in parts
            )
        known, word = self.known, self._word
        return b"".join([known.get(x) or word(x) for x in WORDS.findall(text)])

    def decode(self, ids: bytes) -> str:
        """The text that the arc labels of ``ids`` spell."""
        labels = self.labels
        return b"".join([labels[x] for x in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")


def tokenise(
    docs: DataFrame, vocabulary: str, id_col: str = "doc_id", text_col: str = "text", keep_ids: bool = True
) -> DataFrame:
    """Encodes every text and decodes the ids again.

    ``vocabulary`` is the content of a ``tokenizer.json``.  The strings of its
    special tokens become those tokens.  Returns ``id_col``, ``n_tokens``,
    ``ids`` (little-endian unsigned 32-bit numbers; left out without
    ``keep_ids``), ``ids_sha256`` and ``decoded_sha256``.  Null texts count as
    empty and have no tokens.  Repeated rows give repeated results, and an empty
    table gives an empty one.
    """
    # A vocabulary is a few MB whatever the size of the corpus.
    automaton = docs.sparkSession.sparkContext.broadcast(MergeAutomaton.compiled(json.loads(vocabulary)))
    columns = ["id", "n_tokens", "ids", "ids_sha256", "decoded_sha256"]
    kinds = ["long", "long", "binary", "string", "string"]
    kept = [i for i, name in enumerate(columns) if keep_ids or name != "ids"]

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = automaton.value
        for batch in slices(batches):
            ids = [tables.encode(x or "") for x in batch["text"].to_pylist()]
            made = [
                batch["id"],
                pa.array([len(x) // 4 for x in ids], pa.int64()),
                pa.array(ids, pa.binary()),
                pa.array([hashlib.sha256(x).hexdigest() for x in ids], pa.string()),
                pa.array([hashlib.sha256(tables.decode(x).encode()).hexdigest() for x in ids], pa.string()),
            ]
            yield pa.RecordBatch.from_arrays([made[i] for i in kept], [columns[i] for i in kept])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    return texts.mapInArrow(encoded, ", ".join(f"{columns[i]} {kinds[i]}" for i in kept)).withColumnRenamed("id", id_col)
