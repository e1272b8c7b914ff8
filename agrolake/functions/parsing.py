"""Typing of bronze text into silver values.

Bronze keeps every value exactly as the source sent it. Typing never fails a
row: a value that does not read cleanly becomes NULL, and the row is kept.
All functions here are built-in column expressions, so they stay inside
whole-stage code generation.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from agrolake.schemas import MEASURE_TYPES, NAME_COLUMNS

# Default run clock of the batch jobs: 2026-03-01 00:00:00 UTC.
DEFAULT_NOW = datetime(2026, 3, 1, tzinfo=timezone.utc)

# A plain decimal number: optional sign, digits with an optional fraction,
# no thousands separators and no exponent. ``$`` would allow a final line break.
PLAIN_DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"
PLAIN_INTEGER = r"^[+-]?[0-9]+\z"
# There is no year 0.
PADDED_DAY = r"^[0-9]{2}/[0-9]{2}/(?!0000)[0-9]{4}\z"
LOOSE_DAY = r"^[0-9]{1,2}/[0-9]{1,2}/(?!0000)[0-9]{4}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_decimal(c, dtype: T.DecimalType) -> Column:
    """Text to decimal, surrounding spaces ignored, rounding half up.

    'NR', '1,200', '' and numbers that overflow the type give NULL.
    """
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(dtype))


def parse_double(c) -> Column:
    """Text to double under the same plain-number rule as ``parse_decimal``."""
    text = F.trim(_col(c))
    return F.when(text.rlike(PLAIN_DECIMAL), text.try_cast(T.DoubleType()))


def parse_row_id(c) -> Column:
    """Record number text to bigint; anything but an integer gives NULL."""
    text = _col(c)
    return F.when(text.rlike(PLAIN_INTEGER), text.try_cast(T.LongType()))


def parse_pricing_date(c) -> Column:
    """Strict ``dd/MM/yyyy``: two-digit day and month and a real calendar day."""
    return _day(_col(c), PADDED_DAY)


def _day(text: Column, pattern: str) -> Column:
    """Day, month and year turned round and cast, which is several times as fast as parsing by a date pattern."""
    day, month, year = (F.split_part(text, F.lit("/"), F.lit(i)) for i in (1, 2, 3))
    return F.when(text.rlike(pattern), F.concat_ws("-", year, month, day).try_cast("date"))


def parse_loose_date(c) -> Column:
    """``d/M/yyyy`` with or without zero padding, still a real calendar day."""
    return _day(_col(c), LOOSE_DAY)


def utc_date(ts) -> Column:
    """Calendar date of a timestamp in UTC, whatever the session time zone."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(_col(ts)) / F.lit(86_400_000_000)).cast("int"))


def timestamp_literal(value: datetime) -> Column:
    """A timestamp constant fixed as an instant, independent of the session zone."""
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    micros = int(value.timestamp()) * 1_000_000 + value.microsecond
    return F.timestamp_micros(F.lit(micros))


def typed_price_columns() -> list[Column]:
    """The twelve business columns of a price row, typed for silver."""
    return [
        parse_pricing_date("date_of_pricing").alias("date_of_pricing"),
        parse_row_id("row_id").alias("row_id"),
        *[F.col(c) for c in NAME_COLUMNS],
        *[parse_decimal(c, t).alias(c) for c, t in MEASURE_TYPES.items()],
    ]


def type_price_rows(bronze: DataFrame, keep_load_date: bool = True) -> DataFrame:
    """Bronze text rows to typed rows; one output row per input row."""
    cols = typed_price_columns()
    if keep_load_date:
        cols.append(F.col("source_file_load_date"))
    return bronze.select(*cols)
