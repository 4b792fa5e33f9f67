"""The mixing model by itself: it learns from the text that it reads."""

from __future__ import annotations

import numpy as np
import pytest

from tillroll.llm.context_mixing import END, ORDERS, SLOT_BITS, ByteCode, MixingModel, SideBySide, _common_words, _count_contexts

PASSAGE = b"quiet harbours seldom teach a captain anything new about storms. "


@pytest.fixture(scope="module")
def untaught() -> MixingModel:
    """A model that saw no training text at all."""
    return MixingModel(ByteCode.built(np.ones(256)), np.zeros((len(ORDERS), 1 << SLOT_BITS), np.float32))


def test_repeating_a_passage_in_a_short_text_lowers_its_bits_per_byte(untaught):
    once, twice, often = untaught.bits([PASSAGE, 2 * PASSAGE, 6 * PASSAGE])
    assert twice / 2 < 0.8 * once
    assert often / 6 < 0.5 * once


def test_bits_do_not_depend_on_the_texts_beside(untaught):
    texts = [PASSAGE, b"", 40 * PASSAGE, b"a", PASSAGE[::-1], PASSAGE]
    together = untaught.bits(texts)
    assert together == pytest.approx([untaught.bits([x])[0] for x in texts], rel=1e-4)
    assert all(x > 0 for x in together)


def test_nothing_known_costs_eight_bits_a_byte(untaught):
    assert untaught.bits([b"", b"abc"]) == pytest.approx([8, 32])


def test_repeats_stay_within_one_text():
    side = SideBySide([PASSAGE, PASSAGE])
    assert not side.repeats()[1].any()
    follower, strength = SideBySide([2 * PASSAGE]).repeats()
    known = np.flatnonzero(strength)
    data = SideBySide([2 * PASSAGE]).data
    assert len(known) >= len(PASSAGE) - 6
    assert (follower[known][:-1] == data[known][:-1]).all()


def test_common_words_are_no_more_than_asked_for(spark):
    counts = spark.createDataFrame([(b"a", 100), (b"b", 50), (b"c", 50), (b"d", 1), (None, 9)], "word binary, count long")
    assert {bytes(x[0]) for x in _common_words(counts, 3).collect()} == {b"a", b"b", b"c"}
    assert {bytes(x[0]) for x in _common_words(counts, 2).collect()} == {b"a"}
    assert _common_words(counts, 0).count() == 0
    assert _common_words(counts.limit(0), 5).count() == 0


def test_contexts_are_counted_once_however_the_texts_are_dealt():
    texts = [PASSAGE, b"", 900 * PASSAGE, PASSAGE[::-1], 3 * PASSAGE]
    code = ByteCode.built(np.ones(256))
    counts = _count_contexts(code, texts)
    assert (counts == sum(_count_contexts(code, [x]).astype(np.int64) for x in texts)).all()
    decisions = sum(code.sizes[list(x) + [END]].sum() for x in texts)
    assert counts.sum(axis=1).tolist() == [decisions] * len(ORDERS)
