"""Toxic texts, told by how well two compressors know their wording.

One zstandard dictionary is trained on toxic texts and one on ordinary texts.
Each holds the stretches that are typical of its own kind.  A text is cut into
windows of a few words, and each window is compressed with either dictionary.
Windows that the toxic dictionary shortens by more than a calibrated threshold
count as hits; a logistic curve fitted on other labelled texts turns the hits of
a text into a score.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import slices

GRAM = 7  # bytes; also the shortest match that the compressors use
WINDOW_WORDS = 4
LEVELS = (0, 2, 4)  # bytes above the threshold

#: Lower-cases A-Z and turns every other ASCII character but letters into a space.
_LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 else 32 for b in range(256))


def windows(text: str | None) -> list[bytes]:
    """A text in windows of ``WINDOW_WORDS`` words.  Two spaces part the words, so
    that a short word and its borders are long enough for a match."""
    words = (text or "").encode().translate(_LETTERS).split()
    return [b"  " + b"  ".join(words[i : i + WINDOW_WORDS]) + b"  " for i in range(0, len(words), WINDOW_WORDS)]


def _grams(data: bytes) -> np.ndarray:
    """Every run of ``GRAM`` bytes of ``data`` as a number."""
    values = np.frombuffer(data, np.uint8).astype(np.uint64)
    size = max(0, len(values) - GRAM + 1)
    return sum((values[i : i + size] << np.uint64(8 * i) for i in range(GRAM)), np.zeros(size, np.uint64))


def _document_counts(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(np.concatenate([np.unique(_grams(x)) for x in texts] or [np.empty(0, np.uint64)]), return_counts=True)


def _stretches(texts: list[bytes], grams: np.ndarray, size: int) -> bytes:
    """The most frequent stretches of ``texts`` that consist of ``grams`` only,
    up to ``size`` bytes, the most frequent last."""
    found: Counter[bytes] = Counter()
    for text in texts:
        inside = np.concatenate([[0], np.isin(_grams(text), grams), [0]]).astype(np.int8)
        turns = np.flatnonzero(np.diff(inside))
        found.update({text[a : b + GRAM - 1] for a, b in zip(turns[::2], turns[1::2], strict=True)})
    content = b" " * 8  # a dictionary cannot be empty
    for stretch, _ in sorted(found.items(), key=lambda x: (-x[1], x[0])):
        if len(content) + len(stretch) < size and stretch not in content:
            content = stretch + b"\n" + content
    return content


def _typical(own: tuple, other: tuple, texts: int, others: int, lift: float, share: float) -> np.ndarray:
    """Grams in at least ``share`` of the texts and ``lift`` times as common as in the other kind."""
    place = np.minimum(np.searchsorted(other[0], own[0]), max(0, len(other[0]) - 1))
    elsewhere = np.where(other[0][place] == own[0], other[1][place], 0) if len(other[0]) else np.zeros(len(own[0]))
    expected = (elsewhere + 0.5) * texts / max(1, others)
    return own[0][(own[1] >= max(3, share * texts)) & (own[1] >= lift * expected)]


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    settings = zstandard.ZstdCompressionParameters(
        strategy=zstandard.STRATEGY_DFAST, min_match=GRAM, window_log=16, hash_log=17, chain_log=17,
        write_content_size=False, format=zstandard.FORMAT_ZSTD1_MAGICLESS,
    )
    dictionary = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=settings)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=settings)


@dataclass
class ToxicityModel:
    """Two dictionaries, the threshold of a hit in bytes, and the logistic curve."""

    toxic: bytes
    ordinary: bytes
    threshold: int = 1
    weights: tuple[float, ...] = (0.0,) * (1 + 2 * len(LEVELS))

    def __post_init__(self) -> None:
        self._made = None

    def __getstate__(self) -> dict:
        return self.__dict__ | {"_made": None}

    @property
    def trained(self) -> bool:
        """Whether the model has seen toxic and ordinary texts; otherwise every text scores 0.5."""
        return any(self.weights)

    def gains(self, text: str | None) -> np.ndarray:
        """For each window, the bytes that the toxic dictionary saves over the ordinary one."""
        self._made = self._made or (_compressor(self.ordinary).compress, _compressor(self.toxic).compress)
        ordinary, toxic = self._made
        return np.array([len(ordinary(x)) - len(toxic(x)) for x in windows(text)], np.int64)

    @staticmethod
    def features(gains: np.ndarray, threshold: int) -> tuple[float, ...]:
        """A constant, then the hits and their share of the windows at three levels of gain."""
        hits = [int((gains >= threshold + more).sum()) for more in LEVELS]
        return 1.0, *np.log1p(hits), *np.sqrt(np.array(hits) / max(1, len(gains)))

    def score(self, text: str | None) -> float:
        margin = float(np.dot(self.weights, self.features(self.gains(text), self.threshold)))
        return 1 / (1 + np.exp(-np.clip(margin, -30, 30)))


def _logistic(x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, float]:
    """Weights of a ridge logistic regression by Newton steps, and the mean loss."""
    weights, ridge = np.zeros(x.shape[1]), 0.1 * np.eye(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights = weights + np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
    p = np.clip(1 / (1 + np.exp(-np.clip(x @ weights, -30, 30))), 1e-9, 1 - 1e-9)
    return weights, -float(np.mean(y * np.log(p) + (1 - y) * np.log(1 - p)))


def fit_toxicity(texts: list[str], toxic: list[int], lift: float = 2.5, share: float = 0.03, size: int = 32_768) -> ToxicityModel:
    """Trains the dictionaries on two thirds of the labelled texts and
    calibrates threshold and curve on the rest."""
    kinds: tuple[list[bytes], list[bytes]] = ([], [])
    rest = []
    for text, label in zip(texts, toxic, strict=True):
        if len(kinds[label]) <= 2 * sum(x[1] == label for x in rest):
            kinds[label].append(b"".join(x[1:-1] for x in windows(text)).join([b" ", b" "]))
        else:
            rest.append((text, label))
    ordinary, bad = map(_document_counts, kinds)
    sizes = len(kinds[1]), len(kinds[0])
    model = ToxicityModel(
        _stretches(kinds[1], _typical(bad, ordinary, *sizes, lift, share), size),
        _stretches(kinds[0], _typical(ordinary, bad, *sizes[::-1], lift, share), size),
    )
    if rest and all(kinds):
        gains, labels = [model.gains(x) for x, _ in rest], np.array([x for _, x in rest], float)
        fits = [
            (*_logistic(np.array([model.features(g, t) for g in gains]), labels), t) for t in range(1, 9)
        ]
        weights, _, model.threshold = min(fits, key=lambda x: x[1])
        model.weights = tuple(weights)
    return model


def train_toxicity(docs: DataFrame, labels: DataFrame, per_label: int = 3_000, longest: int = 20_000) -> ToxicityModel:
    """A model from a bounded sample: at most ``per_label`` texts of each label,
    picked by a hash of their id.  Of a text of more than ``longest`` characters,
    ten stretches spread over all of it take part.

    ``docs`` has ``doc_id`` and ``text``, ``labels`` has ``doc_id`` and
    ``toxic``.  Null labels are left out.  Unless there are texts of both labels
    the model stays untrained, and every text scores 0.5.
    """
    piece = longest // 10
    spread = F.array_join(F.transform(
        F.sequence(F.lit(0), F.lit(9)),
        lambda i: F.substring("text", (i * (F.length("text") - piece) / 9).cast("int") + 1, F.lit(piece)),
    ), " ")
    ranked = labels.filter("toxic IN (0, 1) AND doc_id IS NOT NULL").select("doc_id", "toxic").orderBy(F.xxhash64("doc_id"), "toxic")
    sample = ranked.filter("toxic = 1").limit(per_label).union(ranked.filter("toxic = 0").limit(per_label))
    rows = (
        docs.select("doc_id", "text").filter("text IS NOT NULL").join(F.broadcast(sample), "doc_id")
        .select("doc_id", F.when(F.length("text") > longest, spread).otherwise(F.col("text")).alias("text"), "toxic").toPandas()
        .drop_duplicates().sort_values(["doc_id", "text", "toxic"])
    )
    return fit_toxicity(list(rows["text"]), [int(x) for x in rows["toxic"]])


def score_toxicity(docs: DataFrame, model: ToxicityModel, score_col: str = "score") -> DataFrame:
    """``docs`` with its toxicity from 0 to 1 as ``score_col``, in place of any column of that name.

    Whole texts are scored.  Null and empty texts have no windows and get the
    score of a text without hits.  Repeated rows give repeated results, and an
    empty table gives an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # two dictionaries of bounded size

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            scores = pa.array([shared.value.score(x) for x in batch["text"].to_pylist()], pa.float64())
            names = [x for x in batch.schema.names if x != score_col]
            yield batch.select(names).append_column(score_col, scores)

    kept = docs.drop(score_col)
    return kept.mapInArrow(scored, kept.withColumn(score_col, F.lit(0.0)).schema)
