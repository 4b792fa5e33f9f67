"""Writing a layer to a relational warehouse table and reading it back,
through Spark's JDBC source.

Writes go in batches of ``batch_size`` rows per statement from every task
in parallel (``numPartitions`` caps the concurrent connections).  Reads are
split into ``num_partitions`` ranges of the integer key, so each task reads
one range over its own connection; the range bounds come from one
``min``/``max`` query.  Timestamps travel as UTC because the session time
zone is pinned to UTC (``tillroll.session.configure``), and decimals keep
their declared precision through ``createTableColumnTypes``.

The JDBC driver for the warehouse must be on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_SQL_TYPES = {
    T.LongType: "BIGINT",
    T.IntegerType: "INTEGER",
    T.ShortType: "SMALLINT",
    T.DateType: "DATE",
    T.TimestampType: "TIMESTAMP",
}


def column_types(schema: T.StructType) -> str:
    """``createTableColumnTypes`` text that keeps decimals and small ints
    exact; the database's dialect chooses the type of text columns."""
    parts = []
    for f in schema.fields:
        if isinstance(f.dataType, T.DecimalType):
            sql = f"DECIMAL({f.dataType.precision},{f.dataType.scale})"
        else:
            sql = _SQL_TYPES.get(type(f.dataType))
        if sql is not None:
            parts.append(f"{f.name} {sql}")
    return ", ".join(parts)


def write_warehouse(df: DataFrame, url: str, table: str, properties: dict,
                    *, batch_size: int = 10_000, connections: int = 16, mode: str = "errorifexists") -> None:
    """Write ``df`` to a new warehouse table in batched inserts."""
    (
        df.write.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("batchsize", batch_size)
        .option("numPartitions", connections)
        .option("createTableColumnTypes", column_types(df.schema))
        .options(**properties)
        .mode(mode)
        .save()
    )


def read_warehouse(spark: SparkSession, url: str, table: str, properties: dict,
                   *, key: str = "id", num_partitions: int = 16, schema: T.StructType | None = None) -> DataFrame:
    """Read a warehouse table back in parallel, split on ranges of ``key``."""
    bounds = (
        spark.read.format("jdbc").option("url", url)
        .option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
        .options(**properties).load().first()
    )
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table).options(**properties)
    if bounds["lo"] is not None:
        reader = (
            reader.option("partitionColumn", key)
            .option("lowerBound", int(bounds["lo"]))
            .option("upperBound", int(bounds["hi"]) + 1)
            .option("numPartitions", num_partitions)
        )
    df = reader.load()
    if schema is not None:
        df = df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])
    return df


def warehouse_roundtrip(spark: SparkSession, df: DataFrame, url: str, table: str, properties: dict,
                        *, key: str = "id") -> DataFrame:
    """Write ``df`` to a new warehouse table and return it read back with
    ``df``'s schema."""
    write_warehouse(df, url, table, properties)
    return read_warehouse(spark, url, table, properties, key=key, schema=df.schema)
