"""Small, made-up workbooks as the tables that the loads read."""

from __future__ import annotations

import datetime as dt

from tests.conftest import SMALL
from tillroll.schema import EXPECTED_HEADER
from tillroll.sources.tables import Inputs

SALES = [
    ("2024-03-01 10:15:50.520", "card", "ANON-0001", "38.70", "Latte"),
    ("2024-03-01 12:10:00.100", "card", "ANON-0002", "38.70", "Cocoa"),
    ("2024-03-01 12:40:00.200", "cash", None, "30.00", "Americano"),
    ("2024-03-02 09:05:00.300", "card", "ANON-0001", "25.00", "Espresso"),
    ("2024-03-02 14:30:00.400", "cash", None, "40.01", "Latte"),
]


def workbooks(spark, *books):
    """``sheet_files`` and ``sheet_rows`` of ``books``: (file id, source, landing time, sales[, header])."""
    inputs = Inputs(spark, SMALL)
    files, rows = [], []
    for file_id, name, landed, sales, *header in books:
        files.append((file_id, name, f"/landing/{file_id}_{name}", dt.datetime.fromisoformat(landed), "Sheet1",
                      list(header[0] if header else EXPECTED_HEADER)))
        for i, (when, pay, card, money, coffee) in enumerate(sales):
            t = dt.datetime.fromisoformat(when[:19].ljust(19, "0")) if when[:1] == "2" else dt.datetime(2024, 3, 1)
            rows.append((file_id, i + 2, f"{t:%Y-%m-%d} 00:00:00", when, str(t.hour), pay, card, money, coffee, "Morning",
                         f"{t:%a}", f"{t:%b}", str(t.isoweekday()), str(t.month), "dsnsssssssnn"))
    return spark.createDataFrame(files, inputs.sheet_files.schema), spark.createDataFrame(rows, inputs.sheet_rows.schema)
