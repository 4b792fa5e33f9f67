"""Licence notices in texts, found with a suffix automaton of licence wording.

The automaton holds every run of words of every template.  A text is streamed
through it word by word, which gives at each place the longest run that occurs
in some template (the matching statistics).  Runs that end there are placed on
their templates and chained, with small gaps for edited words, into spans; a
template is present if the chain covers enough of it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import slices

#: Phrases that name a licence by themselves.
PHRASES = {
    "mit": "under the mit license",
    "apache-2": "apache license version 2",
    "cc-by-nc": "cc by nc",
}

#: Usual notices and opening clauses of common licences, by label.
TEMPLATES = [
    ("mit", "released under the MIT license"),
    ("mit", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so"""),
    ("apache-2", "licensed under the Apache License, Version 2.0"),
    ("apache-2", """Unless required by applicable law or agreed to in writing, software distributed under the License
        is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied"""),
    ("gpl-2", "licensed under the GNU General Public License, version 2"),
    ("gpl-3", "licensed under the GNU General Public License, version 3"),
    ("gpl", """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
        General Public License as published by the Free Software Foundation"""),
    ("lgpl", "licensed under the GNU Lesser General Public License"),
    ("agpl", "licensed under the GNU Affero General Public License"),
    ("bsd", """Redistribution and use in source and binary forms, with or without modification, are permitted provided
        that the following conditions are met"""),
    ("mpl-2", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"""),
    ("cc-by-nc", "licensed under CC BY-NC 4.0"),
    ("cc-by-nc", "licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-sa", "licensed under CC BY-SA 4.0"),
    ("cc-by-sa", "licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by", "licensed under CC BY 4.0"),
    ("cc-by", "licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc0", "dedicated to the public domain under CC0 1.0 Universal"),
]

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
_FOLD = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256)
)


def words_of(text: str | None) -> list[bytes]:
    """The words of a text: runs of ASCII letters, digits and non-ASCII characters."""
    return (text or "").encode().translate(_FOLD).split()


@dataclass
class Found:
    """What one text holds: base places, labels by phrase and by template, and the best coverage."""

    starts: list[int]
    phrases: set[str]
    templates: set[str]
    spans: list[tuple[str, int, int]]
    score: float


class LicenceAutomaton:
    """A generalised suffix automaton of the phrases and templates, on words."""

    def __init__(self, phrases: dict[str, str], templates: list[tuple[str, str]], shortest: int, gap: int, cover: float):
        self.shortest, self.gap, self.cover = shortest, gap, cover
        self.sources = [(k, words_of(v), True) for k, v in phrases.items()]
        self.sources += [(k, words_of(v), False) for k, v in templates]
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.places: list[dict[int, int]] = [{}]  # source -> end of the state's run in it
        for number, (_, words, _) in enumerate(self.sources):
            last = 0
            for end, word in enumerate(words, 1):
                last = self._extend(last, word)
                self.places[last][number] = end
        for state in sorted(range(1, len(self.next)), key=lambda s: -self.length[s]):
            for number, end in self.places[state].items():
                self.places[self.link[state]].setdefault(number, end)
        self.words = {w for _, words, _ in self.sources for w in words}
        #: phrases that are suffixes of a state's longest run
        self.phrases: list[list[tuple[str, int]]] = [[] for _ in self.next]
        for label, words, is_phrase in self.sources:
            state = 0
            for word in words if is_phrase else ():
                state = self.next[state][word]
            if state:
                self.phrases[state].append((label, len(words)))
        for state in sorted(range(1, len(self.next)), key=lambda s: self.length[s]):
            self.phrases[state] += self.phrases[self.link[state]]

    def _state(self, length: int, link: int, onward: dict[bytes, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.next.append(onward)
        self.places.append({})
        return len(self.next) - 1

    def _split(self, state: int, word: bytes, onward: int) -> int:
        """A copy of ``onward`` for the shorter runs that end after ``state`` and ``word``."""
        copy = self._state(self.length[state] + 1, self.link[onward], dict(self.next[onward]))
        self.link[onward] = copy
        while state >= 0 and self.next[state].get(word) == onward:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        """Adds ``word`` after the run that ends in ``last``; returns the new end."""
        if word in self.next[last]:  # an earlier source has this run
            onward = self.next[last][word]
            return onward if self.length[onward] == self.length[last] + 1 else self._split(last, word, onward)
        made, state = self._state(self.length[last] + 1, 0, {}), last
        while state >= 0 and word not in self.next[state]:
            self.next[state][word] = made
            state = self.link[state]
        if state >= 0:
            onward = self.next[state][word]
            exact = self.length[onward] == self.length[state] + 1
            self.link[made] = onward if exact else self._split(state, word, onward)
        return made

    def scan(self, words: list[bytes]) -> Found:
        """Streams the words and chains the matches; places count from 0."""
        starts, phrases, runs = [], set(), []
        known = self.words
        state = length = 0
        before = -1
        for place in [i for i, w in enumerate(words) if w in known]:
            if place != before + 1 and length:
                runs.append((before, state, length))
                state = length = 0
            old, word = (before, state, length), words[place]
            while state and word not in self.next[state]:
                state = self.link[state]
                length = self.length[state]
            state = self.next[state].get(word, 0)
            length = length + 1 if state else 0
            if length <= old[2]:
                runs.append(old)
            before = place
            for label, size in self.phrases[state]:
                if size <= length:
                    starts.append(place - size + 1)
                    phrases.add(label)
        runs.append((before, state, length))

        chains: dict[int, list[list[int]]] = {}  # source -> first and last word, end in the source, words covered
        for last, state, length in runs:
            if length < self.shortest:
                continue
            for number, end in self.places[state].items():
                if self.sources[number][2]:
                    continue
                first, begin = last - length + 1, end - length
                own = chains.setdefault(number, [])
                chain = own[-1] if own else None
                if chain and first - chain[1] <= self.gap + 1 and 0 <= begin - chain[2] <= self.gap:
                    chain[1:] = [last, end, chain[3] + length]
                else:
                    own.append([first, last, end, length])
        covered = [
            (words / len(self.sources[number][1]), self.sources[number][0], first, last)
            for number, own in chains.items() for first, last, _, words in own
        ]
        spans = sorted((label, first, last) for share, label, first, last in covered if share >= self.cover)
        return Found(
            starts,
            phrases,
            {label for label, _, _ in spans},
            spans,
            1.0 if starts else min(1.0, max([x[0] for x in covered], default=0.0)),
        )


def scan_licences(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    phrases: dict[str, str] = PHRASES,
    templates: list[tuple[str, str]] = TEMPLATES,
    shortest: int = 3,
    gap: int = 4,
    cover: float = 0.8,
) -> DataFrame:
    """The licence notices of every text.

    Returns ``id_col``, ``n_words``, ``n_base`` (places where a phrase stands),
    ``first_word`` and ``last_word`` (their smallest and largest start, from 0;
    null without one), ``base_labels`` (of phrases), ``labels`` (of phrases and
    of templates of which at least ``cover`` is there), both sorted and joined
    by commas, ``score`` (1 with a phrase, else the best template coverage) and
    ``spans`` (``label:first word-last word`` of each place of a template).  Null
    texts count as empty; repeated rows give repeated results, and an empty table
    gives an empty one.
    """
    # The automaton has the size of the templates, whatever the corpus.
    automaton = docs.sparkSession.sparkContext.broadcast(LicenceAutomaton(phrases, templates, shortest, gap, cover))

    def scanned(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [words_of(x) for x in batch["text"].to_pylist()]
            found = [automaton.value.scan(x) for x in texts]
            yield pa.RecordBatch.from_pydict({
                "id": batch["id"],
                "n_words": pa.array([len(x) for x in texts], pa.int64()),
                "n_base": pa.array([len(x.starts) for x in found], pa.int64()),
                "first_word": pa.array([min(x.starts, default=None) for x in found], pa.int64()),
                "last_word": pa.array([max(x.starts, default=None) for x in found], pa.int64()),
                "base_labels": pa.array([",".join(sorted(x.phrases)) for x in found], pa.string()),
                "labels": pa.array([",".join(sorted(x.phrases | x.templates)) for x in found], pa.string()),
                "score": pa.array([x.score for x in found], pa.float64()),
                "spans": pa.array([[f"{k}:{a}-{b}" for k, a, b in x.spans] for x in found], pa.list_(pa.string())),
            })

    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    kinds = (
        "id long, n_words long, n_base long, first_word long, last_word long, base_labels string, "
        "labels string, score double, spans array<string>"
    )
    return texts.mapInArrow(scanned, kinds).withColumnRenamed("id", id_col)
