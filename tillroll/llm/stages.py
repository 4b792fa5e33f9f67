"""Helpers shared by the operators: settled tables and small Arrow slices."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.session import run_folder
from tillroll.sources.tables import write_and_read


def settled(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared working folder and read back.

    Later readers start at the files, so nothing is computed twice, a lost
    executor costs only its own tasks, and Spark knows the table's size when
    it chooses between a broadcast and a shuffle join.
    """
    return write_and_read(df.sparkSession, df, run_folder(df.sparkSession, label))


def slices(batches: Iterable[pa.RecordBatch], rows: int = 256) -> Iterator[pa.RecordBatch]:
    """The batches in pieces of at most ``rows`` rows, so that only a few
    texts exist as Python objects at a time."""
    for batch in batches:
        for start in range(0, batch.num_rows, rows):
            yield batch.slice(start, rows)


def ascii_lower(text: Column) -> Column:
    """``text`` with A-Z in lower case and every other letter as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
