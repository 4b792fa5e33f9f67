"""Table rules: NOT NULL, CHECK and width constraints, unique keys, surrogate
ids and the reject report.

Parquet enforces none of these, so they are DataFrame jobs.  A rule report
is one aggregation per table (every rule is a ``count_if``); a load guards
the rows it writes with ``guard_rules``, which raises inside the write job
itself, so a violation aborts the job before Spark commits any file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.operators.projection import first_failed_rule
from tillroll.schema import PAYMENT_TYPES


def _passes_check(cond: Column) -> Column:
    # A CHECK passes when its condition is true or NULL.
    return F.coalesce(cond, F.lit(True))


def _not_null(table: str, cols: list[str]) -> list[tuple[str, Column]]:
    return [(f"{table}.{c}:not_null", F.col(c).isNotNull()) for c in cols]


def staging_rules() -> list[tuple[str, Column]]:
    """Rules of the staging table."""
    return [
        *_not_null("staged_sales", ["id", "sale_datetime", "load_date", "src_name", "row_hash"]),
        ("staged_sales.payment_type:max_len_10", _passes_check(F.length("payment_type") <= 10)),
    ]


def clean_rules() -> list[tuple[str, Column]]:
    """Rules of the clean table."""
    return [
        *_not_null("clean_sales", [
            "id", "sale_date", "sale_datetime", "revenue_rub", "coffee_name", "load_date",
            "src_row_hash", "src_name",
        ]),
        ("clean_sales.payment_type:max_len_10", _passes_check(F.length("payment_type") <= 10)),
        ("clean_sales.hour_of_day:check", _passes_check(F.col("hour_of_day").between(0, 23))),
        ("clean_sales.payment_type:check", _passes_check(F.col("payment_type").isin(PAYMENT_TYPES))),
        ("clean_sales.revenue_rub:check", _passes_check(F.col("revenue_rub") > 0)),
    ]


def mart_rules() -> list[tuple[str, Column]]:
    """Rules of the daily mart."""
    return [
        *_not_null("mart_days", [
            "sale_date", "total_revenue_rub", "avg_check_rub", "total_units_sold", "top_hour",
            "top_hour_sales",
        ]),
        ("mart_days.top_hour:check", _passes_check(F.col("top_hour").between(0, 23))),
    ]


def rule_violations(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """(rule, violations) for every rule, from one aggregation."""
    counts = df.agg(*[F.count_if(~ok).alias(f"_r{i}") for i, (_, ok) in enumerate(rules)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(name).alias("rule"), F.col(f"_r{i}").alias("violations"))
        for i, (name, _) in enumerate(rules)
    ]))
    return counts.select(stacked.alias("r")).select("r.rule", "r.violations")


def constraint_check(staged: DataFrame, clean: DataFrame, mart: DataFrame) -> DataFrame:
    """Violations per rule of the three layer tables; every rule is listed."""
    return (
        rule_violations(staged, staging_rules())
        .unionByName(rule_violations(clean, clean_rules()))
        .unionByName(rule_violations(mart, mart_rules()))
    )


def forbidden_reason() -> Column:
    """Why the clean layer cannot hold a staged row that meets the business
    rules, else NULL: its date key and positive amount are constraints."""
    return F.when(F.col("sale_date").isNull(), "no_sale_date").when(F.col("revenue_rub") <= 0, "no_positive_revenue")


def guard_rules(df: DataFrame, rules: list[tuple[str, Column]]) -> DataFrame:
    """``df`` unchanged, but evaluating it fails on the first row that breaks
    a rule, naming the rule.

    Put in front of a write, the failing task aborts the whole job, so no
    file is committed.
    """
    broken = F.lit(None).cast("string")
    for name, ok in reversed(rules):
        broken = F.when(~ok, F.lit(name)).otherwise(broken)
    check = F.when(
        broken.isNotNull(), F.raise_error(F.concat(F.lit("constraint violated: "), broken))
    ).otherwise(F.lit(True))
    return df.where(check)


# Unique keys of the layers: (name, table, columns).
UNIQUE_KEYS = [
    ("stg_id", "staged", ["id"]),
    ("stg_natural", "staged", ["src_name", "sale_datetime", "row_hash"]),
    ("ods_id", "clean", ["id"]),
    ("ods_hash", "clean", ["src_row_hash"]),
    ("dm_date", "mart", ["sale_date"]),
]


def duplicate_keys(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key values held by more than one row, with their row counts."""
    complete = df
    for k in keys:
        complete = complete.where(F.col(k).isNotNull())
    return complete.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)


def unique_key_check(staged: DataFrame, clean: DataFrame, mart: DataFrame) -> DataFrame:
    """Per layer key: distinct duplicated values and rows beyond the first."""
    tables = {"staged": staged, "clean": clean, "mart": mart}
    parts = []
    for name, table, keys in UNIQUE_KEYS:
        dup = duplicate_keys(tables[table], keys)
        parts.append(dup.agg(
            F.lit(name).alias("key_name"),
            F.count(F.lit(1)).alias("duplicate_keys"),
            F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("excess_rows"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reject_report(staged: DataFrame) -> DataFrame:
    """Staged rows the clean load drops, with the first rule each breaks."""
    return staged.select("id", "src_name", first_failed_rule().alias("reason")).where(
        F.col("reason").isNotNull()
    )
