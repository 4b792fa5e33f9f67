"""Keyed writes expressed as DataFrame transforms.

Each function takes the current content of a table and a batch and returns
the table's new content; writing it (whole, or only its touched partitions)
is the caller's choice (see ``tillroll.sources.layers``).

* ``range_replace``: delete a source's rows inside its window, append the batch.
* ``insert_if_absent``: append batch rows whose key is not yet present.
* ``upsert_by_hash``: replace matched hashes, keep their ids, insert the rest.
* ``upsert_by_date``: replace matched dates outright, insert the rest.
* ``sync_range``: make a range of the clean layer equal a staged snapshot.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.projection import in_range


def max_id(df: DataFrame, column: str = "id") -> int:
    """Largest id of a table, 0 when empty (one scalar to the driver)."""
    value = df.agg(F.max(column).alias("m")).first()["m"]
    return 0 if value is None else int(value)


def assign_ids(df: DataFrame, above: int, column: str = "id") -> DataFrame:
    """Give every row a unique id greater than ``above``.

    Ids come from the partition index and row position, so no shuffle or
    global ordering is needed; gaps are allowed.
    """
    return df.withColumn(column, F.lit(above + 1) + F.monotonically_increasing_id())


def range_replace(target: DataFrame, batch: DataFrame, windows: DataFrame) -> DataFrame:
    """Remove each windowed source's rows inside ``[window_from, window_to)``
    and append ``batch`` as it is; other rows stay.

    ``windows`` has one row per source (src_name, window_from, window_to).
    """
    w = windows.select("src_name", F.col("window_from").alias("_lo"), F.col("window_to").alias("_hi"))
    hit = in_range(F.col("sale_datetime"), F.col("_lo"), F.col("_hi"))
    kept = target.join(w, "src_name", "left").where(~F.coalesce(hit, F.lit(False)))
    return kept.select(*target.columns).unionByName(batch.select(*target.columns))


def absent_rows(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """Batch rows whose key is in neither the target nor earlier in the batch.

    Equal keys mean equal content, so any copy may survive.
    """
    return batch.dropDuplicates(keys).join(target.select(*keys), keys, "left_anti")


def insert_if_absent(target: DataFrame, batch: DataFrame, keys: list[str]) -> DataFrame:
    """The target plus every batch row with a new key, once."""
    return target.unionByName(absent_rows(target, batch, keys).select(*target.columns))


def upsert_by_hash(clean: DataFrame, delta: DataFrame, key: str = "src_row_hash",
                   first_new_id: int | None = None) -> DataFrame:
    """Matched hashes take the delta's values and keep their id; new hashes
    are inserted with unused ids; other rows stay.

    ``delta`` has one row per hash and the clean columns except ``id``.
    One full outer join on the hash does the whole upsert.
    """
    if first_new_id is None:
        first_new_id = max_id(clean) + 1
    cols = [c for c in clean.columns if c not in ("id", key)]
    d = delta.select(key, *[F.col(c).alias(f"_d_{c}") for c in cols], F.lit(True).alias("_in_delta"))
    joined = clean.join(d, key, "full")
    from_delta = F.col("_in_delta").isNotNull()
    new_id = F.lit(first_new_id) + F.monotonically_increasing_id()
    out = joined.select(
        F.coalesce(F.col("id"), new_id).alias("id"),
        key,
        *[F.when(from_delta, F.col(f"_d_{c}")).otherwise(F.col(c)).alias(c) for c in cols],
    )
    return out.select(*clean.columns)


def upsert_by_date(mart: DataFrame, days: DataFrame) -> DataFrame:
    """Each day replaces the mart row of its date in every column, or is
    inserted; other dates stay."""
    kept = mart.join(days.select("sale_date"), "sale_date", "left_anti")
    return kept.unionByName(days.select(*mart.columns))


def sync_range(clean: DataFrame, staged_rows: DataFrame, date_from, date_to,
               key: str = "src_row_hash", first_new_id: int | None = None) -> DataFrame:
    """Make the clean rows of ``[date_from, date_to)`` equal the staged rows.

    ``staged_rows`` are the staged rows of the range that pass the rules,
    projected to clean columns (without id), one per hash.  A clean row in
    the range whose hash is staged stays as it is; a staged hash missing
    from clean is inserted with an unused id; a clean row in the range whose
    hash nobody stages is removed.  Rows outside the range stay.
    """
    if first_new_id is None:
        first_new_id = max_id(clean) + 1
    inside = in_range(F.col("sale_datetime"), date_from, date_to)
    outside = clean.where(~F.coalesce(inside, F.lit(False)))
    current = clean.where(inside)
    kept = current.join(staged_rows.select(key), key, "left_semi")
    fresh = staged_rows.join(current.select(key), key, "left_anti")
    fresh = fresh.withColumn("id", F.lit(first_new_id) + F.monotonically_increasing_id())
    return outside.unionByName(kept).unionByName(fresh.select(*clean.columns))
