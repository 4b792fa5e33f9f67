"""The preparation of a training corpus: four stages over a table of documents.

Each stage takes the documents that the stage before kept, and its result is
written and read again before the next one starts.  The stages drop toxic
documents, exact copies and near duplicates; the last one packs what is left
into batches of similar length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.exact_dedup import without_duplicates
from tillroll.llm.length_buckets import pack_by_length
from tillroll.llm.near_dedup import near_duplicates
from tillroll.llm.stages import settled
from tillroll.llm.toxicity import score_toxicity, train_toxicity
from tillroll.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents that a model trained on the ``labels`` table finds acceptable.

    Null and empty texts stay.  Without labels of both kinds nothing can be
    judged, and all documents stay.
    """
    model = train_toxicity(docs, read_table(spark, sf_dir, "labels"))
    if not model.trained:
        return docs
    score = "toxicity"
    while score in docs.columns:
        score += "_"
    return score_toxicity(docs, model, score).filter(F.col(score) < 0.5).select(docs.columns)


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each text, that with the largest id; a null text counts as empty."""
    return without_duplicates(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each component of near duplicates, that with the smallest id.

    Documents without words or without an id stay; rows that share an id stay or
    go together.
    """
    dropped = settled(near_duplicates(docs).filter("NOT kept").select("doc_id"), "near-copies")
    return docs.join(dropped, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """A batch and a place in it for every document, also for empty and repeated ones."""
    return pack_by_length(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("near_dedup", drop_near_duplicates),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settled(stage(spark, docs, sf_dir), name)
    return docs
