"""Reading the input tables and writing result tables.

Inputs are Parquet tables named after their content (``sheet_files``,
``sheet_rows``, ``staged_sales``, ``clean_sales``, ``mart_days``,
``run_requests``) inside one folder.  Reads go through ``spark.read.parquet``
so column pruning and filters reach the scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

INPUT_TABLES = [
    "sheet_files", "sheet_rows", "staged_sales", "clean_sales", "mart_days", "run_requests",
]


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table from ``folder``."""
    return spark.read.parquet(table_path(folder, name))


class Inputs:
    """Lazy access to the input tables of one folder: ``Inputs(spark, f).sheet_rows``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getattr__(self, name: str) -> DataFrame:
        if name in INPUT_TABLES:
            return read_table(self.spark, self.folder, name)
        raise AttributeError(name)


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    mode: str = "errorifexists",
) -> None:
    """Write ``df`` as a Parquet table at ``path``."""
    writer = df.write.mode(mode).format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)


def write_and_read(
    spark: SparkSession,
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
) -> DataFrame:
    """Write ``df`` to a new table at ``path`` and return the table read back.

    The read-back plan starts at the written files, so the lineage before
    the write is cut and a lost executor never recomputes it.
    """
    write_table(df, path, partition_by)
    return spark.read.schema(df.schema).parquet(path).select(*df.columns)
