"""Exact duplicates of whole texts, found with two passes over a Bloom filter.

Most documents of a corpus have no copy, so grouping all of them by a digest
would shuffle rows for nothing.  The first pass hashes every text to two cells
of one block of a Bloom filter and counts the hits of each cell; cells hit at
least twice form the filter of texts that may repeat.  The second pass tests
every row against that filter where it was read: a row with a cell that was hit
only once is unique and goes straight to the result, and only the others are
shuffled and compared by SHA-256.

The filter has ``bits_per_row`` bits a row and never more than
``max_filter_bits``, which bounds what is broadcast.  A fuller filter lets more
unique rows into the shuffle and changes no result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import block_count, maybe_held, repeated_cells
from tillroll.llm.stages import settled

def _flagged(rows: DataFrame, bits_per_row: int, max_filter_bits: int) -> DataFrame:
    """``rows`` with ``may_repeat``: whether another row may have the same ``text``."""
    rows = rows.withColumn("hashed", F.xxhash64("text"))
    blocks = block_count(rows.count(), bits_per_row, max_filter_bits)
    repeated = settled(repeated_cells(rows.select("hashed"), blocks), "repeat-filter")
    return maybe_held(rows, "hashed", blocks, repeated, "may_repeat").drop("hashed")


def duplicate_groups(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits_per_row: int = 16,
    max_filter_bits: int = 1 << 29,
) -> DataFrame:
    """For each row of ``docs``, the group of equal texts that it belongs to.

    Returns ``id_col``, ``keep_id`` (the largest id of the group, whose row
    stays), ``group_size``, ``kept`` and ``text_sha256``.  A null text counts
    as empty.  Rows that share id and text count separately in the group size
    and share the decision.  A row with a null id is kept only if no row of
    its group has an id.  Other columns are ignored; an empty table gives an
    empty result.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    tested = _flagged(rows, bits_per_row, max_filter_bits)
    digest = F.sha2(F.col("text"), 256).alias("text_sha256")
    single = tested.filter("NOT may_repeat").select(
        F.col("id"), F.col("id").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), digest
    )
    candidates = settled(tested.filter("may_repeat").select("id", digest), "repeat-candidates")
    groups = settled(
        candidates.groupBy("text_sha256").agg(
            F.max("id").alias("keep_id"), F.count("*").alias("group_size")
        ),
        "repeat-groups",
    )
    compared = candidates.join(groups, "text_sha256").select(
        "id", "keep_id", "group_size", "text_sha256"
    )
    return single.unionByName(compared).select(
        F.col("id").alias(id_col),
        "keep_id",
        "group_size",
        F.col("id").eqNullSafe(F.col("keep_id")).alias("kept"),
        "text_sha256",
    )


def without_duplicates(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    bits_per_row: int = 16,
    max_filter_bits: int = 1 << 29,
) -> DataFrame:
    """The rows of ``docs``, one for each text: that with the largest id.

    All columns stay.  Of rows that share id and text, or copies without an
    id, one stays.  Only rows that may have a copy are shuffled.
    """
    rows = docs.select(
        F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"), F.struct("*").alias("whole")
    )
    tested = _flagged(rows, bits_per_row, max_filter_bits)
    candidates = settled(
        tested.filter("may_repeat").select(
            F.sha2("text", 256).alias("digest"), "id", F.monotonically_increasing_id().alias("place"), "whole"
        ),
        "repeat-candidates",
    )
    # Places are unique, so the join below deals even a huge group evenly.
    first = candidates.groupBy("digest").agg(F.max(F.struct("id", "place")).alias("first")).select("first.place")
    return (
        tested.filter("NOT may_repeat").select("whole.*")
        .unionByName(candidates.join(first, "place", "left_semi").select("whole.*"))
    )
