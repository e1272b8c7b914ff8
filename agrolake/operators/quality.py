"""Data-quality operators: typing failures, completeness, repeats and rules.

Rules are SQL predicates kept by name. A row passes a rule only if the
predicate is true; NULL fails. The kept rows and the quarantined rows of one
rule set therefore always add up to the input exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from agrolake.functions.parsing import parse_decimal
from agrolake.schemas import MEASURE_TYPES


def cast_error_report(bronze: DataFrame) -> DataFrame:
    """Rows with at least one measure that fails its decimal typing.

    ``<measure>_error`` holds the upper-case column name when the measure is
    NULL or does not read as a plain decimal of its type, else NULL.
    """
    errors = [
        F.when(parse_decimal(c, t).isNull(), F.lit(c.upper())).alias(f"{c}_error")
        for c, t in MEASURE_TYPES.items()
    ]
    report = bronze.select("row_id", "date_of_pricing", *errors)
    any_error = None
    for c in MEASURE_TYPES:
        cond = F.col(f"{c}_error").isNotNull()
        any_error = cond if any_error is None else any_error | cond
    return report.where(any_error)


def count_non_null(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per column: the table's row count and the column's non-NULL count.

    One scan with partial aggregation, then a 13-row unpivot.
    """
    columns = columns or df.columns
    counts = df.agg(F.count(F.lit(1)).alias("__total"),
                    *[F.count(F.col(c)).alias(f"__nn{i}") for i, c in enumerate(columns)])
    stacked = F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(f"__nn{i}").alias("non_null_rows"))
        for i, c in enumerate(columns)]))
    return (counts.select(F.col("__total").alias("total_rows"), stacked.alias("s"))
            .select("s.column_name", "total_rows", "s.non_null_rows"))


def duplicate_rows(df: DataFrame, count_col: str = "copies") -> DataFrame:
    """Distinct rows occurring at least twice, with their number of copies.

    Most rows occur once, so they are brought together before they are counted: counts kept where
    the rows are read would outgrow a task's memory and shrink nothing.
    """
    return (df.repartition(*df.columns).groupBy(*df.columns).agg(F.count(F.lit(1)).alias(count_col))
            .where(F.col(count_col) >= 2))


def distinct_rows(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Exact repeats removed; NULL equals NULL. As in ``duplicate_rows``, rows meet first."""
    rows = df.select(*columns) if columns else df
    return rows.repartition(*rows.columns).distinct()


def rows_with_null(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a NULL in any of ``columns``; empty strings are values."""
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return df.where(cond)


def first_loaded_per_key(bronze: DataFrame, keys: list[str],
                         load_col: str = "source_file_load_date",
                         tie_columns: list[str] | None = None) -> DataFrame:
    """One whole row per key: the earliest loaded, ties broken by ``tie_columns``
    compared in order (text in code-point order, NULL first).

    A ``min`` over a struct whose leading fields are the ordering keeps the
    choice deterministic. As in ``duplicate_rows``, the rows of a key meet first.
    """
    rest = [c for c in bronze.columns if c not in keys]
    ties = tie_columns if tie_columns is not None else [c for c in rest if c != load_col]
    order = [load_col, *ties]
    tail = [c for c in rest if c not in order]
    best = F.min(F.struct(*[F.col(c).alias(f"o{i}") for i, c in enumerate(order)],
                          *[F.col(c).alias(f"t{i}") for i, c in enumerate(tail)]))
    picked = bronze.repartition(*keys).groupBy(*keys).agg(best.alias("b"))
    fields = {c: f"b.o{i}" for i, c in enumerate(order)}
    fields.update({c: f"b.t{i}" for i, c in enumerate(tail)})
    return picked.select(*[F.col(c) if c in keys else F.col(fields[c]).alias(c)
                           for c in bronze.columns])


def rule_check(rules: dict[str, str]) -> Column:
    """True where every named SQL rule is true; a NULL result fails."""
    cond = F.lit(True)
    for predicate in rules.values():
        cond = cond & F.coalesce(F.expr(predicate), F.lit(False))
    return cond


def expect_all_or_drop(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Rows that satisfy every rule (batch or stream)."""
    return df.where(rule_check(rules))


def quarantine(df: DataFrame, rules: dict[str, str]) -> DataFrame:
    """Rows failing at least one rule, repeats kept (batch or stream)."""
    return df.where(~rule_check(rules))


# Consistency rules of a typed price row, by name.
PRICE_RULES = {
    "min_above_max": "minimum_price > maximum_price",
    "modal_outside_range": "modal_price < minimum_price OR modal_price > maximum_price",
    "non_positive_price": "minimum_price <= 0 OR maximum_price <= 0 OR modal_price <= 0",
}


def price_rule_violations(bronze: DataFrame, rules: dict[str, str] = PRICE_RULES) -> DataFrame:
    """One row per price row and broken rule, prices typed, record text raw.

    A comparison with a NULL breaks nothing. The rules are evaluated in one
    projection and the broken ones exploded, so the scan is read once.
    """
    typed = bronze.select(
        "row_id", "date_of_pricing", "market_name", "product_name",
        *[parse_decimal(c, MEASURE_TYPES[c]).alias(c)
          for c in ("minimum_price", "maximum_price", "modal_price")])
    broken = F.filter(F.array(*[
        F.when(F.coalesce(F.expr(p), F.lit(False)), F.lit(name)) for name, p in rules.items()
    ]), lambda x: x.isNotNull())
    return typed.select("*", F.explode(broken).alias("rule"))
