"""Bloom filters of bounded size, built and tested with column expressions.

A filter is a table ``(block, bitmap)``.  A hash picks one block and two cells
in it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.stages import settled

BLOCK_BITS = 32768  # the width of the bitmaps that bitmap_construct_agg builds


def _cell(hashed: Column, part: int) -> Column:
    """One of two 15-bit cell numbers taken from the upper half of a hash."""
    return F.shiftrightunsigned(hashed, 34 + 15 * part).bitwiseAND(BLOCK_BITS - 1)


def _is_set(bitmap: Column, cell: Column) -> Column:
    """Whether ``cell`` is set in a bitmap; false where there is no bitmap."""
    byte = F.conv(F.hex(F.substring(bitmap, (cell / 8).cast("int") + 1, F.lit(1))), 16, 10)
    return F.coalesce(F.getbit(byte.cast("long"), (cell % 8).cast("int")) == 1, F.lit(False))


def block_count(rows: int, bits_per_row: int, max_filter_bits: int) -> int:
    """Blocks for ``rows`` hashes: a power of two, and at most twice ``max_filter_bits`` in all."""
    return 1 << max(0, min(max_filter_bits, max(1, rows) * bits_per_row) // BLOCK_BITS).bit_length()


def repeated_cells(hashes: DataFrame, blocks: int, least: int = 2) -> DataFrame:
    """The filter of possibly repeated hashes: one row ``(block, bitmap)`` for
    each block with a cell that at least ``least`` rows hit.

    ``hashes`` has a long column ``hashed``.  Hits are counted before the
    shuffle, so a text with many copies stays one row a task.
    """
    hits = hashes.select(
        F.pmod("hashed", F.lit(blocks)).alias("block"),
        F.explode(F.array(_cell(F.col("hashed"), 0), _cell(F.col("hashed"), 1))).alias("cell"),
    )
    return (
        hits.groupBy("block", "cell").count().filter(F.col("count") >= least)
        .groupBy("block").agg(F.bitmap_construct_agg("cell").alias("bitmap"))
    )


def maybe_held(rows: DataFrame, hashed: str, blocks: int, cells: DataFrame, flag: str) -> DataFrame:
    """``rows`` with ``flag``: whether the filter has both cells of the column ``hashed``."""
    # The filter has at most blocks * BLOCK_BITS / 8 bytes, which the caller bounds.
    tested = rows.withColumn("block", F.pmod(hashed, F.lit(blocks))).join(F.broadcast(cells), "block", "left")
    held = _is_set(F.col("bitmap"), _cell(F.col(hashed), 0)) & _is_set(F.col("bitmap"), _cell(F.col(hashed), 1))
    return tested.withColumn(flag, held).drop("block", "bitmap")


def among(
    rows: DataFrame, key: str, wanted: DataFrame, bits_per_row: int = 16, max_filter_bits: int = 1 << 29
) -> DataFrame:
    """The ``rows`` whose ``key`` may be in ``wanted``, without a shuffle of ``rows``.

    ``wanted`` names each key once.  None of the wanted rows is missing; a few
    others may be among them.
    """
    blocks = block_count(wanted.count(), bits_per_row, max_filter_bits)
    cells = settled(repeated_cells(wanted.select(F.xxhash64(key).alias("hashed")), blocks, 1), "wanted-filter")
    return maybe_held(rows.withColumn("hashed", F.xxhash64(key)), "hashed", blocks, cells, "held").filter("held").select(rows.columns)
