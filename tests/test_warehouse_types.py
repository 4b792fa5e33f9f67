"""Column types the warehouse table is created with keep decimals and
small integers exact."""

from tillroll.schema import CLEAN_SCHEMA
from tillroll.sources.warehouse import column_types


def test_clean_layer_column_types():
    text = column_types(CLEAN_SCHEMA)
    assert "revenue_rub DECIMAL(10,2)" in text
    assert "hour_of_day SMALLINT" in text
    assert "sale_datetime TIMESTAMP" in text
    assert text.startswith("id BIGINT")
