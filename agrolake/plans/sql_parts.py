"""Shared pieces of the DuckDB reference SQL: typing of bronze text."""

PLAIN_DECIMAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)"


def sql_decimal(col: str, precision: int) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '{PLAIN_DECIMAL_RE}') "
            f"THEN TRY_CAST(trim({col}) AS DECIMAL({precision},2)) END")


def sql_double(col: str) -> str:
    return (f"CASE WHEN regexp_full_match(trim({col}), '{PLAIN_DECIMAL_RE}') "
            f"THEN TRY_CAST(trim({col}) AS DOUBLE) END")


SQL_DATE = ("CASE WHEN regexp_full_match(date_of_pricing, '[0-9]{2}/[0-9]{2}/[0-9]{4}') "
            "THEN CAST(try_strptime(date_of_pricing, '%d/%m/%Y') AS DATE) END")
SQL_ROW_ID = ("CASE WHEN regexp_full_match(row_id, '[+-]?[0-9]+') "
              "THEN TRY_CAST(row_id AS BIGINT) END")
SQL_TONNES = sql_decimal("arrival_in_tonnes", 18)
SQL_MIN = sql_decimal("minimum_price", 36)
SQL_MAX = sql_decimal("maximum_price", 36)
SQL_MODAL = sql_decimal("modal_price", 36)

# Silver typing of price_reports, as a derived table.
TYPED_PRICES = f"""
SELECT {SQL_DATE} AS date_of_pricing, {SQL_ROW_ID} AS row_id,
       state_name, market_name, productgroup_name, product_name, variety, origin,
       {SQL_TONNES} AS arrival_in_tonnes, {SQL_MIN} AS minimum_price,
       {SQL_MAX} AS maximum_price, {SQL_MODAL} AS modal_price,
       source_file_load_date
FROM price_reports"""

NOW_SQL = "TIMESTAMPTZ '2026-03-01 00:00:00+00'"
