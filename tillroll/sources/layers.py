"""The three warehouse layers as partitioned Parquet tables under one root.

==========  =============================  ==========================
layer       table                          partitioned by
==========  =============================  ==========================
``stg``     ``stg/coffee_sales``           ``event_date`` (UTC date of
                                           ``sale_datetime``)
``ods``     ``ods/coffee_sales_clean``     ``sale_date``
``dm``      ``dm/coffee_sales_daily``      not partitioned (one row a day)
==========  =============================  ==========================

Loads only rewrite the partitions they touch.  A write goes in three steps:
the new content of the touched partitions is written to a scratch folder of
the run, read back, and then written over the table with dynamic partition
overwrite, so untouched partitions stay as they are and a plan never
overwrites files it is still reading.  Dynamic overwrite leaves a partition
alone that gets no rows, so a partition that loses its last row is overwritten
by itself with an empty file.  The scratch folder goes when the write is done.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tillroll.schema import CLEAN_SCHEMA, MART_SCHEMA, STAGING_SCHEMA
from tillroll.sources.tables import write_and_read

LAYERS = {
    "stg": ("coffee_sales", STAGING_SCHEMA, "event_date"),
    "ods": ("coffee_sales_clean", CLEAN_SCHEMA, "sale_date"),
    "dm": ("coffee_sales_daily", MART_SCHEMA, None),
}


def _physical(layer: str, df: DataFrame) -> DataFrame:
    """Add the derived partition column a layer stores, and ask adaptive
    execution to rebalance the rows by partition value before the write.

    Rebalancing groups each date's rows into few tasks (few files per
    partition instead of one per task and date) while splitting a date too
    large for one task, so a hot day does not become one straggler.
    """
    if layer == "stg":
        df = df.withColumn("event_date", F.to_date("sale_datetime"))
    _, _, part = LAYERS[layer]
    if part is not None:
        df = df.hint("rebalance", part)
    return df


class LayerStore:
    """Staging, clean and mart tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # ------------------------------------------------------------ paths
    def path(self, layer: str) -> str:
        table, _, _ = LAYERS[layer]
        return f"{self.root}/{layer}/{table}"

    def _hadoop(self, path: str):
        """``path`` and its file system, as Hadoop objects."""
        hpath = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        return hpath, hpath.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())

    @contextmanager
    def scratch(self, df: DataFrame, label: str) -> Iterator[DataFrame]:
        """``df`` written once to a new folder and read back; the folder goes
        when the block ends."""
        path = f"{self.root}/_scratch/{label}-{uuid.uuid4().hex[:12]}"
        try:
            yield write_and_read(self.spark, df, path)
        finally:
            hpath, fs = self._hadoop(path)
            fs.delete(hpath, True)

    def exists(self, layer: str) -> bool:
        hpath, fs = self._hadoop(self.path(layer))
        return fs.exists(hpath)

    # ------------------------------------------------------- bootstrap
    def bootstrap(self, existing: dict[str, DataFrame] | None = None) -> None:
        """Create every missing layer table: from ``existing`` content when
        given (an initial import), else empty with its fixed schema.  An
        existing table is never altered."""
        existing = existing or {}
        for layer, (_, schema, _) in LAYERS.items():
            if not self.exists(layer):
                self.create(layer, existing.get(layer, self.spark.createDataFrame([], schema)))

    def create(self, layer: str, content: DataFrame) -> None:
        """Create one layer table from ``content``; fails if it exists."""
        _, schema, _ = LAYERS[layer]
        typed = content.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])
        self._write(layer, typed, mode="errorifexists")

    # ------------------------------------------------------------ reads
    def _read_stored(self, layer: str) -> DataFrame:
        """The layer table as stored, partition column included."""
        _, schema, part = LAYERS[layer]
        if layer == "stg":
            schema = T.StructType([*schema.fields, T.StructField("event_date", T.DateType())])
        return self.spark.read.schema(schema).parquet(self.path(layer))

    def read(self, layer: str) -> DataFrame:
        """The layer table with its fixed columns, in order."""
        _, schema, _ = LAYERS[layer]
        return self._read_stored(layer).select(*[f.name for f in schema.fields])

    def read_partitions(self, layer: str, values: list) -> DataFrame:
        """Only the given partitions of a layer, pruned at the scan (the
        filter is on the stored partition column, so only those folders are
        listed and read)."""
        _, schema, part = LAYERS[layer]
        if part is None:
            return self.read(layer)
        if not values:
            return self.read(layer).limit(0)
        stored = self._read_stored(layer).where(F.col(part).isin(values))
        return stored.select(*[f.name for f in schema.fields])

    def read_between(self, layer: str, first, last) -> DataFrame:
        """The partitions from the date of ``first`` to that of ``last``, pruned at the scan."""
        _, schema, part = LAYERS[layer]
        stored = self._read_stored(layer).where(F.col(part).between(F.lit(first).cast("date"), F.lit(last).cast("date")))
        return stored.select(*[f.name for f in schema.fields])

    # ----------------------------------------------------------- writes
    def _write(self, layer: str, df: DataFrame, mode: str) -> None:
        _, schema, part = LAYERS[layer]
        writer = _physical(layer, df.select(*[f.name for f in schema.fields])).write.format("parquet").mode(mode)
        if part is not None:
            writer = writer.partitionBy(part).option("partitionOverwriteMode", "dynamic")
        writer.save(self.path(layer))

    def replace_all(self, layer: str, content: DataFrame) -> None:
        """Replace the whole table with ``content``."""
        _, _, part = LAYERS[layer]
        with self.scratch(content, layer) as copy:
            writer = _physical(layer, copy).write.format("parquet").mode("overwrite")
            if part is not None:
                writer = writer.partitionBy(part).option("partitionOverwriteMode", "static")
            writer.save(self.path(layer))

    def replace_partitions(self, layer: str, content: DataFrame, touched: list) -> None:
        """Replace the ``touched`` partitions with ``content`` (their complete
        new rows); other partitions stay."""
        _, _, part = LAYERS[layer]
        if part is None:
            self.replace_all(layer, content)
            return
        if not touched:
            return
        with self.scratch(content, layer) as copy:
            day = F.to_date("sale_datetime") if part == "event_date" else F.col(part)
            present = {r[0] for r in copy.select(day).distinct().collect()}
            gone = [d for d in touched if d not in present]
            emptied = self._read_stored(layer).where(F.col(part).isin(gone)).select(part).distinct().collect()
            self._write(layer, copy, mode="overwrite")
            for row in emptied:
                self._empty_partition(layer, row[0])

    def _empty_partition(self, layer: str, value) -> None:
        _, schema, part = LAYERS[layer]
        stored = T.StructType([f for f in schema.fields if f.name != part])
        self.spark.createDataFrame([], stored).write.mode("overwrite").parquet(f"{self.path(layer)}/{part}={value}")

    def append(self, layer: str, rows: DataFrame) -> None:
        """Append rows (no existing file is rewritten)."""
        _, schema, part = LAYERS[layer]
        writer = _physical(layer, rows.select(*[f.name for f in schema.fields])).write.format("parquet").mode("append")
        if part is not None:
            writer = writer.partitionBy(part)
        writer.save(self.path(layer))
