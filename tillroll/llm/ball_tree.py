"""Exact search for the largest inner products with ball trees.

The vectors are dealt over shards of a bounded size, and each shard gets a ball
tree: nested groups of vectors with a centre and a radius.  No vector of a ball
can have an inner product with a query above ``query . centre + |query| *
radius``.  A search opens balls in the order of that bound and stops where it
falls below the kth score found so far.

Every query first searches one shard.  Its kth score there goes along to all
other shards, which then open only balls that could still beat it.
"""

from __future__ import annotations

import heapq
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tillroll.llm.stages import settled

LEAF_ROWS = 64


class BallTree:
    """A ball tree over integer vectors (rows of ``points``) with their ids."""

    def __init__(self, ids: np.ndarray, points: np.ndarray):
        self.ids, self.points = ids, points
        order = np.arange(len(ids))
        self.children: list[tuple[int, int] | None] = []
        self.rows: list[np.ndarray] = []
        centres, radii = [], []
        waiting = [(order, -1, 0)]
        exact = points.astype(float)
        while waiting:
            rows, parent, side = waiting.pop()
            node = len(self.rows)
            if parent >= 0:
                self.children[parent][side] = node
            inside = exact[rows]
            centre = inside.mean(axis=0)
            distances = np.linalg.norm(inside - centre, axis=1)
            centres.append(centre)
            radii.append(distances.max())
            self.rows.append(rows)
            self.children.append(None)
            if len(rows) > LEAF_ROWS:
                # Halves along the line from the farthest vector to the one farthest from it.
                far = inside[distances.argmax()]
                other = inside[np.linalg.norm(inside - far, axis=1).argmax()]
                ranked = rows[np.argsort(inside @ (other - far), kind="stable")]
                self.children[node] = [-1, -1]
                waiting += [(ranked[: len(rows) // 2], node, 0), (ranked[len(rows) // 2 :], node, 1)]
        self.centres, self.radii = np.array(centres), np.array(radii)

    def search(self, own: int, query: np.ndarray, k: int, floor: int | None) -> list[tuple[int, int]]:
        """The best ``k`` pairs (score, -id) of vectors other than ``own`` that
        score at least ``floor``."""
        exact = query.astype(float)
        bounds = self.centres @ exact + np.linalg.norm(exact) * self.radii
        bounds += 1 + 1e-9 * np.abs(bounds)  # above any rounding error
        best: list[tuple[int, int]] = []
        queue = [(-bounds[0], 0)]
        while queue:
            bound, node = heapq.heappop(queue)
            least = best[0][0] if len(best) == k else floor
            if least is not None and -bound < least:
                break
            if self.children[node]:
                for child in self.children[node]:
                    heapq.heappush(queue, (-bounds[child], child))
                continue
            rows = self.rows[node]
            scores = self.points[rows] @ query
            wanted = np.flatnonzero(scores >= least) if least is not None else range(len(rows))
            for i in wanted:
                if self.ids[rows[i]] != own:
                    found = (int(scores[i]), -int(self.ids[rows[i]]))
                    if len(best) < k:
                        heapq.heappush(best, found)
                    elif found > best[0]:
                        heapq.heapreplace(best, found)
        return best


def _search_shard(k: int):
    def searched(vectors: pd.DataFrame, queries: pd.DataFrame) -> pd.DataFrame:
        found = []
        if len(vectors) and len(queries):
            size = max(vectors["point"].map(len).max(), queries["point"].map(len).max())

            def pad(point: np.ndarray) -> np.ndarray:
                return np.pad(point, (0, size - len(point)))

            tree = BallTree(vectors["id"].to_numpy(), np.stack([pad(x) for x in vectors["point"]]))
            for own, point, floor in zip(queries["id"], queries["point"], queries["floor"], strict=True):
                known = None if pd.isna(floor) else int(floor)
                found += [(own, -other, score) for score, other in tree.search(own, pad(point), k, known)]
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"])

    return searched


def top_inner_products(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 5,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
    scale: int = 256,
    shard_rows: int = 16_384,
    block_rows: int = 4_096,
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query.

    ``queries`` has the columns of ``vectors``.  Components are compared as
    ``floor(scale * x)``, so scores are exact integers.  Returns ``query_id``,
    ``rank`` from 1, ``vec_id`` and ``score``; ties go to the smaller id, and a
    query never finds vectors with its own id.  Vectors that are null or hold a
    null, a NaN or an infinity take no part, and shorter ones count as filled up
    with zeros.  With fewer than ``k`` other vectors, all are returned.  Query
    rows that share an id are one query (the vector that sorts last); repeated
    rows of ``vectors`` are found as often as they occur.  An empty table gives
    an empty result.
    """

    def whole(df: DataFrame) -> DataFrame:
        usable = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
        return df.filter(F.col(id_col).isNotNull() & usable).select(
            F.col(id_col).cast("long").alias("id"),
            F.transform(vector_col, lambda x: F.floor(x.cast("double") * scale).cast("long")).alias("point"),
        )

    held, asked = settled(whole(vectors), "vectors"), settled(
        # One query for each id, so that repeated rows don't share its places.
        whole(queries).groupBy("id").agg(F.max("point").alias("point")), "queries"
    )
    shards, blocks = max(1, ceil(held.count() / shard_rows)), max(1, ceil(asked.count() / block_rows))
    shard = F.pmod(F.xxhash64("id"), F.lit(shards))
    kinds = "query_id long, vec_id long, score long"

    dealt = held.withColumn("shard", shard)
    home = asked.withColumn("shard", shard).withColumn("floor", F.lit(None).cast("long"))
    first = settled(
        dealt.groupBy("shard").cogroup(home.groupBy("shard")).applyInPandas(_search_shard(k), kinds), "home-scores"
    )
    if shards > 1:
        reached = first.groupBy("query_id").agg(
            F.when(F.count("*") == k, F.min("score")).alias("floor")
        )
        onward = (
            home.drop("floor").join(reached.withColumnRenamed("query_id", "id"), "id", "left")
            .withColumn("block", F.pmod(F.xxhash64("id", F.lit(1)), F.lit(blocks)).cast("int"))
            .withColumn("other", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
            .filter("other <> shard").select(F.col("other").cast("long").alias("shard"), "block", "id", "point", "floor")
        )
        repeated = dealt.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
        rest = (
            repeated.groupBy("shard", "block").cogroup(onward.groupBy("shard", "block"))
            .applyInPandas(_search_shard(k), kinds)
        )
        first = first.union(rest)
    ranked = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        first.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )
