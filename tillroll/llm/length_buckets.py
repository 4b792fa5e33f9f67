"""Packing documents into batches of similar length.

A padded batch costs its longest document's length for every row.  Dynamic
programming over the length histogram of all documents picks the bucket
boundaries with the least padding for a given number of buckets.  Inside each
bucket, documents form batches that hold as many rows as the token budget
allows at the bucket's length.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.stages import settled

EXACT_BITS = 7  # lengths keep this many leading bits, so an edge is under 1 % too long
SLICE_ROWS = 20_000


def _edge(length: Column) -> Column:
    """``length`` rounded up to its leading bits: at most 128 values for each
    doubling, which bounds the histogram however long the documents are."""
    bits = F.length(F.bin(length))
    step = F.pow(F.lit(2), F.greatest(bits - F.lit(EXACT_BITS + 1), F.lit(0)))
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(edges: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """Upper bucket boundaries that give the least padded total length.

    ``edges`` are the ascending lengths of the histogram and ``counts`` their
    documents.  ``cost[j]`` is the least total of the first ``j`` bins; a last
    bucket over bins ``i..j-1`` adds their documents times ``edges[j-1]``.
    """
    bins = len(edges)
    if not bins:
        return []
    before = np.concatenate([[0], np.cumsum(counts)]).astype(float)
    cost = np.full(bins + 1, np.inf)
    cost[0] = 0
    cuts = []
    for _ in range(min(buckets, bins)):
        longer, cut = np.full(bins + 1, np.inf), np.zeros(bins + 1, dtype=int)
        for j in range(1, bins + 1):
            totals = cost[:j] + (before[j] - before[:j]) * edges[j - 1]
            cut[j] = int(np.argmin(totals))
            longer[j] = totals[cut[j]]
        cost = longer
        cuts.append(cut)
    boundaries, j = [], bins
    for cut in reversed(cuts):
        boundaries.append(int(edges[j - 1]))
        j = cut[j]
    return boundaries[::-1]


def pack_by_length(
    docs: DataFrame,
    length: Column | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
    buckets: int = 16,
    token_budget: int = 262_144,
) -> DataFrame:
    """A batch for every document.

    ``length`` is the number of tokens of a document; by default its UTF-8
    bytes and one end mark, the most that a byte-level tokeniser can make of
    it.  Returns ``id_col``, ``n_tokens``, ``padded_length`` (the bucket's
    boundary), ``batch_id`` (``bucket:number``) and ``batch_row``.  All batches
    of a bucket but its last are full; a document longer than the budget is a
    batch of its own.  Null texts count as empty, and repeated rows take a
    place each.  An empty table gives an empty result.
    """
    if length is None:
        length = F.octet_length(F.coalesce(F.col(text_col), F.lit(""))) + 1
    lengths = settled(
        docs.select(F.col(id_col).alias("id"), length.cast("long").alias("n_tokens")), "lengths"
    )
    histogram = lengths.groupBy(_edge(F.col("n_tokens")).alias("edge")).count().orderBy("edge").collect()
    edges = np.array([r["edge"] for r in histogram], dtype=np.int64)
    counts = np.array([r["count"] for r in histogram], dtype=np.int64)
    boundaries = best_boundaries(edges, counts, buckets)

    bucket, pieces, low = F.lit(None).cast("int"), F.lit(1), -1
    for number, high in reversed(list(enumerate(boundaries))):
        low = boundaries[number - 1] if number else -1
        held = int(counts[(edges > low) & (edges <= high)].sum())
        bucket = F.when(F.col("n_tokens") <= high, number).otherwise(bucket)
        pieces = F.when(F.col("n_tokens") <= high, -(-held // SLICE_ROWS)).otherwise(pieces)
    tops = F.array(*[F.lit(b).cast("long") for b in boundaries or [1]])

    placed = lengths.withColumn("bucket", bucket).withColumn(
        "piece", F.pmod(F.xxhash64("id", "n_tokens"), pieces)
    )
    # Rows are numbered within pieces of a bounded size; a running total of the
    # pieces' sizes turns that into a number within the whole bucket.
    earlier = Window.partitionBy("bucket").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        placed.groupBy("bucket", "piece").count()
        .select("bucket", "piece", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("offset"))
    )
    in_piece = Window.partitionBy("bucket", "piece").orderBy("id", "n_tokens")
    numbered = (
        placed.withColumn("row", F.row_number().over(in_piece) - 1)
        .join(offsets, ["bucket", "piece"])
        .withColumn("row", F.col("row") + F.col("offset"))
        .withColumn("padded_length", tops[F.col("bucket")])
        .withColumn("rows", F.greatest(F.floor(F.lit(token_budget) / F.col("padded_length")), F.lit(1)))
    )
    return numbered.select(
        F.col("id").alias(id_col),
        "n_tokens",
        "padded_length",
        F.concat_ws(":", "bucket", F.floor(F.col("row") / F.col("rows"))).alias("batch_id"),
        (F.col("row") % F.col("rows")).cast("int").alias("batch_row"),
    )
