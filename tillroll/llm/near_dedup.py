"""Near duplicates with an LSH forest over MinHash signatures.

A document is the set of its distinct word shingles.  Documents with equal sets
form a class, and one member stands for it.  Each tree of the forest orders the
classes by its own part of the MinHash signature.  Documents that are alike
share a long prefix of that part, so they lie side by side: the neighbours with
the longest common prefix are the candidates.  In a sparse region one shared
value is enough for that; where a common passage makes many documents share
values, only those with a longer prefix stay neighbours.  The depth thus follows
each region.  The trees are searched in waves, and a later wave passes over
documents that links have joined already, so even a large group of copies needs
little more than one link a document.

The last byte of each MinHash value tells how alike two candidates are; those
that are clearly far apart go.  The others are confirmed on the full shingle
sets.  The links then join into components, written to shared storage after
every round.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.bloom import among
from tillroll.llm.stages import settled, slices

TREES = 16
DEPTH = 6  # MinHash values in the part of the signature that orders one tree
WAVES = ((2, 1), (14, 3))  # trees of each wave, and how many neighbours a row has in them
RARE = 4  # documents that may share a MinHash value for it to count as rare
WORDS_AT_ONCE = 4096
LONGEST_WORD = 256  # bytes; a longer word counts by its digest, which bounds the tables below

_BASE = np.uint64(0x9E3779B97F4A7C15)
_UNBASE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_FACTORS = np.random.default_rng(7).integers(0, 1 << 63, TREES * DEPTH, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the rolling hash's base and of its inverse modulo 2**64."""
    up = np.full(size, _BASE)
    down = np.full(size, _UNBASE)
    up[0] = down[0] = 1
    return np.cumprod(up, dtype=np.uint64), np.cumprod(down, dtype=np.uint64)


def shingle_set(text: str | None, width: int = 5) -> np.ndarray:
    """Sorted distinct 64-bit hashes of the ``width``-word shingles of a text.

    A-Z count as a-z, and words end at ASCII white space.  A text with fewer
    words is one shingle; without words the set is empty.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    if max(map(len, words)) > LONGEST_WORD:
        words = [w if len(w) <= LONGEST_WORD else hashlib.blake2b(w, digest_size=32).hexdigest().encode() for w in words]
    width = min(width, len(words))
    parts = [words[i : i + WORDS_AT_ONCE + width - 1] for i in range(0, len(words) - width + 1, WORDS_AT_ONCE)]
    return np.unique(np.concatenate([_shingles(part, width) for part in parts]))


def _shingles(words: list[bytes], width: int) -> np.ndarray:
    """A hash of every ``width`` words in a row.

    Shingles are substrings of the words joined by single spaces; prefix sums
    of a rolling hash give each one's hash from its two ends.
    """
    data = np.frombuffer(b" ".join(words), np.uint8)
    sizes = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(sizes + 1) - 1
    starts = ends - sizes
    starts, ends = starts[: len(words) - width + 1], ends[width - 1 :]
    up, down = _powers(1 << max(16, len(data).bit_length()))
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data + np.uint64(1)) * up[: len(data)], out=sums[1:])
    mixed = (sums[ends] - sums[starts]) * down[starts]
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed = (mixed ^ (mixed >> np.uint64(shift))) * np.uint64(factor)
    return mixed ^ (mixed >> np.uint64(31))


def signature(shingles: np.ndarray) -> bytes:
    """The MinHash values of a set as big-endian numbers, which sort as bytes."""
    lowest = np.full(len(_FACTORS), 0xFFFFFFFF, np.uint64)
    for start in range(0, len(shingles), 4096):
        part = shingles[start : start + 4096]
        lowest = np.minimum(lowest, ((part * _FACTORS[:, None]) >> np.uint64(32)).min(axis=1))
    return lowest.astype(">u4").tobytes()


def _sketch(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingle_set(x) for x in batch["text"].to_pylist()]
        signatures = [signature(x) if len(x) else None for x in sets]
        yield pa.RecordBatch.from_pydict({
            "id": batch["id"],
            "n_shingles": pa.array([len(x) for x in sets], pa.int64()),
            "set_hash": pa.array([hashlib.blake2b(x.tobytes(), digest_size=16).digest() if len(x) else None for x in sets], pa.binary()),
            "signature": pa.array(signatures, pa.binary()),
            "short": pa.array([x and x[3::4] for x in signatures], pa.binary()),
        })


def _full_sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        sets = [shingle_set(x).tobytes() for x in batch["text"].to_pylist()]
        yield pa.RecordBatch.from_pydict({"id": batch["id"], "shingles": pa.array(sets, pa.binary())})


def _neighbours(reach: int):
    """Pairs of near rows of one sorted order that share a prefix and are not joined yet.

    A row pairs with the next one of another component, and with up to ``reach - 1``
    later ones whose common prefix is as long.  Rows inside a run of one component
    are passed over, so that copies which are joined already hide nobody.  The rows
    at either end of a task come back with a null ``a``, to be paired across tasks.
    """
    span = reach + 1

    def edges(rows: tuple[np.ndarray, ...]) -> pa.RecordBatch:
        tree, keys, ids, own = rows
        nothing = pa.nulls(len(ids), pa.int64())
        return pa.RecordBatch.from_pydict({
            "a": nothing, "b": nothing, "at": nothing, "tree": pa.array(tree, pa.int32()),
            "key": pa.array([k.astype(">u4").tobytes() for k in keys], pa.binary()), "id": pa.array(ids), "own": pa.array(own),
        })

    def paired(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, at = None, TaskContext.get().partitionId() << 40
        for batch in batches:
            keys = np.frombuffer(b"".join(batch["key"].to_pylist()), ">u4").reshape(-1, DEPTH).astype(np.uint32)
            new = (batch["tree"].to_numpy(), keys, batch["id"].to_numpy(), batch["own"].to_numpy())
            if rows is None and len(keys):
                yield edges(tuple(x[:span] for x in new))
            rows = new if rows is None else tuple(np.concatenate([x[-span:], y]) for x, y in zip(rows, new, strict=True))
            tree, _, _, own = rows
            joined = (tree[1:] == tree[:-1]) & (own[1:] == own[:-1])
            outer = np.ones(len(own), bool)
            outer[1:-1] = ~(joined[:-1] & joined[1:])
            tree, keys, ids, own = rows = tuple(x[outer] for x in rows)
            nearest = np.zeros(len(ids), np.int64)
            found = [np.empty((2, 0), np.int64)]
            for step in range(1, min(span, len(ids) - 1) + 1):
                alike = np.logical_and.accumulate(keys[:-step] == keys[step:], axis=1).sum(axis=1)
                alike[(tree[:-step] != tree[step:]) | (own[:-step] == own[step:])] = 0
                first = nearest[:-step] == 0
                near = np.flatnonzero((alike > 0) & (first | ((reach > 1) & (alike >= nearest[:-step]))))
                nearest[:-step][first] = alike[first]
                found.append(np.stack([ids[near], ids[near + step]]))
            pairs = np.unique(np.sort(np.concatenate(found, axis=1), axis=0), axis=1)
            found = {"a": pa.array(pairs[0]), "b": pa.array(pairs[1]), "at": pa.array(np.full(pairs.shape[1], at))}
            at += 1
            others = {"tree": pa.int32(), "key": pa.binary(), "id": pa.int64(), "own": pa.int64()}
            yield pa.RecordBatch.from_pydict(found | {name: pa.nulls(pairs.shape[1], kind) for name, kind in others.items()})
        if rows is not None and len(rows[0]):
            yield edges(tuple(x[-span:] for x in rows))

    return paired


def _linked(similarity: float):
    """The pairs whose full sets are similar enough."""
    percent = round(100 * similarity)

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            linked = []
            for x, y in zip(batch["x"], batch["y"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                union = len(np.union1d(x, y))
                linked.append(100 * (len(x) + len(y) - union) >= percent * union)
            yield batch.select(["a", "b", "at"]).filter(pa.array(linked, pa.bool_()))

    return compared


def _sorted_out(near: int, linkable: int):
    """Pairs that agree in at least ``near`` of their short MinHash values, and
    whether they agree in at least ``linkable``."""

    def compared(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, y = (
                np.frombuffer(b"".join(batch[name].to_pylist()), np.uint8).reshape(-1, TREES * DEPTH) for name in ("x", "y")
            )
            alike = (x == y).sum(axis=1)
            yield (
                batch.select(["a", "b", "at"]).append_column("linkable", pa.array(alike >= linkable))
                .filter(pa.array(alike >= near))
            )

    return compared


def plausible_pairs(pairs: DataFrame, short: DataFrame, similarity: float) -> DataFrame:
    """Rows ``(a, b, at, linkable)``: ``pairs`` without those that are clearly far apart.

    A pair counts as near from a similarity of about ``2 * similarity - 1`` on
    (see ``linked_components``).  Pairs that agree in five standard deviations
    fewer values than a linked pair would on average are not ``linkable``.
    """
    values = TREES * DEPTH
    expected = values * similarity
    linkable = int(expected - 5 * (expected * (1 - similarity)) ** 0.5)
    near = min(linkable, int(values * max(0.0, 2 * similarity - 1) * 0.8))
    return (
        pairs.join(short.toDF("a", "x"), "a").join(short.toDF("b", "y"), "b")
        .select("a", "b", "at", "x", "y").mapInArrow(_sorted_out(near, linkable), "a long, b long, at long, linkable boolean")
    )


def candidate_pairs(classes: DataFrame, components: DataFrame, trees: range, reach: int) -> DataFrame:
    """Distinct pairs ``(a, b, at)`` of neighbours in any of ``trees`` that no component joins yet.
    ``at`` tells roughly where in the order a pair stands.

    ``classes`` has rows ``(id, signature, n_shingles)``.  Equal keys are in the order
    of their sizes, since of documents that share one passage the shortest are most alike.
    """
    size = 4 * DEPTH
    owned = classes.join(components.toDF("id", "own"), "id", "left").withColumn("own", F.coalesce("own", "id"))
    keyed = owned.select(
        "id", "own", "n_shingles", "signature", F.explode(F.sequence(F.lit(trees.start), F.lit(trees.stop - 1))).alias("tree")
    ).select("tree", F.expr(f"substring(signature, tree * {size} + 1, {size})").alias("key"), "n_shingles", "id", "own")
    # The id is part of the order, so a range of equal signatures can be split.
    order = ["tree", "key", "n_shingles", "id"]
    schema = "a long, b long, at long, tree int, key binary, id long, own long"
    found = settled(
        keyed.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_neighbours(reach), schema), "neighbours"
    )
    # A few rows for each task of the step above.
    ends = found.filter("a IS NULL").select("tree", "key", "id", "own").distinct()
    across = ends.coalesce(1).sortWithinPartitions("tree", "key", "id").mapInArrow(_neighbours(reach), schema)
    return found.union(across).filter("a IS NOT NULL").groupBy("a", "b").agg(F.min("at").alias("at"))


def rare_value_pairs(classes: DataFrame, components: DataFrame) -> DataFrame:
    """Pairs ``(a, b, at)`` that share a MinHash value which at most ``RARE`` rows have.

    Where a passage gives thousands of documents the same long prefixes, the order
    within them is a matter of chance.  Real copies also share values from outside
    the passage, and these are rare.
    """
    owned = classes.join(components.toDF("id", "own"), "id", "left").withColumn("own", F.coalesce("own", "id"))
    values = owned.select(F.struct("id", "own").alias("held"), "signature", F.explode(F.sequence(F.lit(0), F.lit(TREES * DEPTH - 1))).alias("at"))
    shared = values.groupBy(F.expr("xxhash64(at, substring(signature, 4 * at + 1, 4))").alias("value")).agg(
        F.count("*").alias("n"), F.min("held").alias("x"), F.max("held").alias("y")
    )
    return shared.filter(F.col("n").between(2, RARE) & (F.col("x.own") != F.col("y.own"))).select(
        F.col("x.id").alias("a"), F.col("y.id").alias("b"), F.col("value").alias("at")
    )


def linked_components(classes: DataFrame, texts: DataFrame, similarity: float) -> DataFrame:
    """Rows ``(id, component)`` of the linked ones among ``classes``, rows
    ``(id, signature, short, n_shingles)``, confirmed on full sets.

    The trees come in waves.  The first one only pairs each row with the next, which
    joins most of a large group with a link or two a document; the second looks
    further, but only between components, and also follows rare values.

    Many edited copies of one text can be unlike each other, though each is
    linked with the original, and then hide it from some of them in every
    tree.  Jaccard distance is a metric, so two partners of one document have
    at most twice the linking distance.  Near pairs between different
    components are therefore followed: each document is also compared with the
    best-linked partner of the other, until a round finds no more links.  A
    pair whose ends have no links yet waits for a later round.
    """
    short = classes.select("id", "short")

    def confirmed(wanted: DataFrame) -> DataFrame:
        needed = wanted.select(F.explode(F.array("a", "b")).alias("id")).distinct()
        sets = settled(among(texts, "id", needed).mapInArrow(_full_sets, "id long, shingles binary"), "shingle-sets")
        full = wanted.join(sets.toDF("a", "x"), "a").join(sets.toDF("b", "y"), "b")
        return settled(full.select("a", "b", "at", "x", "y").mapInArrow(_linked(similarity), "a long, b long, at long"), "linked")

    def plausible(found: DataFrame) -> DataFrame:
        return settled(plausible_pairs(found, short, similarity), "plausible")

    nothing = classes.sparkSession.createDataFrame([], "a long, b long")
    components, links, tested, start = nothing.toDF("id", "component"), nothing, nothing, 0
    for trees, reach in WAVES:
        pairs = candidate_pairs(classes, components, range(start, start + trees), reach)
        if start:
            pairs = pairs.union(rare_value_pairs(classes, components)).groupBy("a", "b").agg(F.min("at").alias("at"))
        known = plausible(pairs.join(tested, ["a", "b"], "left_anti"))
        found = confirmed(known.filter("linkable").drop("linkable"))
        components = merged(components, found)
        links, tested, start = links.union(found.select("a", "b")), tested.union(known.select("a", "b")), start + trees
    near = settled(tested.union(tested.select("b", "a")).toDF("id", "other"), "near")
    while True:
        ends = links.select("a", "b").union(links.select("b", "a")).toDF("id", "other")
        degrees = ends.groupBy("id").count().withColumnRenamed("id", "other")
        partners = settled(
            ends.join(degrees, "other").groupBy("id").agg(F.max_by("other", F.struct("count", "other")).alias("partner")),
            "partners",
        )
        fresh = settled(followed_pairs(near, partners, components).join(tested, ["a", "b"], "left_anti"), "followed")
        if fresh.isEmpty():
            return components
        found = confirmed(plausible(fresh.withColumn("at", F.col("a"))).filter("linkable").drop("linkable"))
        if found.isEmpty():
            return components
        links, tested = links.union(found.select("a", "b")), tested.union(fresh)
        components = merged(components, found)


def followed_pairs(near: DataFrame, partners: DataFrame, components: DataFrame) -> DataFrame:
    """Distinct pairs ``(a, b)`` of a document and the partner of one that is ``near`` it.

    ``near`` has rows ``(id, other)``, ``partners`` a row ``(id, partner)`` for every
    linked document.  Where many documents share a passage, most near ones have no
    links, and the first join drops those.  Pairs inside one component go too.
    """
    leads = partners.join(components, "id").toDF("other", "partner", "component")
    pairs = near.join(leads, "other").filter("partner <> id").select("id", "component", "partner").distinct()
    return (
        pairs.join(components, ["id", "component"], "left_anti")
        .select(F.least("id", "partner").alias("a"), F.greatest("id", "partner").alias("b")).distinct()
    )


def merged(components: DataFrame, links: DataFrame) -> DataFrame:
    """``components`` (rows ``(id, component)``) after joining the ends of ``links``."""
    if links.isEmpty():
        return components
    ends = links.select("a", "b").union(links.select("b", "a")).toDF("id", "other")
    members = settled(
        components.union(ends.select("id", F.col("id").alias("component")).distinct().join(components, "id", "left_anti")),
        "members",
    )
    between = links.join(members.toDF("a", "x"), "a").join(members.toDF("b", "y"), "b").filter("x <> y")
    joined = connected(between.select(F.col("x").alias("a"), F.col("y").alias("b"), "at"))
    return settled(
        members.join(joined.toDF("component", "lowest"), "component", "left")
        .select("id", F.coalesce("lowest", "component").alias("component")),
        "components",
    )


def _stars(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same connections as the links ``(a, b)`` of one task, each id linked with the smallest one it reaches there."""
    parents: dict[int, int] = {}

    def top(node: int) -> int:
        while (above := parents[node]) != node:
            parents[node] = node = parents[above]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_pylist(), batch["b"].to_pylist(), strict=True):
            low, high = sorted((top(parents.setdefault(a, a)), top(parents.setdefault(b, b))))
            parents[high] = low
    nodes = list(parents)
    yield pa.RecordBatch.from_pydict({"a": pa.array(nodes, pa.int64()), "b": pa.array([top(x) for x in nodes], pa.int64())})


def connected(links: DataFrame) -> DataFrame:
    """Rows ``(id, component)`` for every id in ``links`` (``a``, ``b``, ``at``):
    ``component`` is the smallest id that can be reached.

    Links from one stretch of a sorted order form long chains.  Each task first
    joins those of its own stretch, told by ``at``.  Every round then passes the
    smallest label to the neighbours and follows each label to its own label,
    which halves the length of the chains that are left.
    """
    links = settled(links.repartitionByRange("at", "a", "b").select("a", "b").mapInArrow(_stars, "a long, b long"), "stars")
    edges = settled(links.union(links.select("b", "a")).toDF("id", "other").distinct(), "links")
    labels = settled(
        edges.groupBy("id").agg(F.least("id", F.min("other")).alias("component")), "labels"
    )
    while True:
        near = (
            edges.join(labels.select(F.col("id").alias("other"), "component"), "other")
            .groupBy("id").agg(F.min("component").alias("near"))
        )
        onward = labels.select(F.col("id").alias("component"), F.col("component").alias("onward"))
        after = settled(
            labels.join(near, "id").join(onward, "component", "left").select(
                "id",
                F.least("component", "near", "onward").alias("component"),
                (F.least("near", "onward") < F.col("component")).alias("moved"),
            ),
            "labels",
        )
        labels = after.select("id", "component")
        if after.filter("moved").isEmpty():
            return labels


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.75
) -> DataFrame:
    """The component of near duplicates of every document.

    Two documents are linked if the Jaccard similarity of their shingle sets is
    at least ``similarity`` (whole per cent).  Returns ``id_col``,
    ``n_shingles``, ``component_id`` (the smallest id that links reach) and
    ``kept`` (whether the row is that document).  Documents without words link
    with nothing.  Rows that share an id count as one document in the links; a
    row with a null id links with nothing and is kept.  Other columns are
    ignored; an empty table gives an empty result.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).cast("string").alias("text"))
    sketches = settled(
        texts.mapInArrow(_sketch, "id long, n_shingles long, set_hash binary, signature binary, short binary"), "sketches"
    )
    named = sketches.filter("id IS NOT NULL AND set_hash IS NOT NULL")
    classes = settled(named.groupBy("set_hash").agg(F.min("id").alias("id"), F.count("*").alias("copies")), "classes")
    stand_ins = settled(
        named.select("id", "signature", "short", "n_shingles").join(classes.select("id"), "id", "left_semi"), "stand-ins"
    )
    components = linked_components(stand_ins, texts, similarity)
    groups = settled(
        classes.join(components, "id", "left")
        .select("set_hash", F.coalesce("component", "id").alias("component_id"), "id", "copies")
        .filter("copies > 1 OR component_id <> id").select("set_hash", "component_id"),
        "near-groups",
    )
    return sketches.join(groups, "set_hash", "left").select(
        F.col("id").alias(id_col),
        "n_shingles",
        F.when(F.col("id").isNotNull(), F.coalesce("component_id", "id")).alias("component_id"),
        F.coalesce(F.col("id") == F.coalesce("component_id", "id"), F.lit(True)).alias("kept"),
    )
