"""Column functions: typing of landed text, clocks and calendar attributes."""

from agrolake.functions.parsing import (
    parse_decimal, parse_pricing_date, parse_row_id, parse_loose_date, parse_double,
    type_price_rows, utc_date, timestamp_literal, DEFAULT_NOW,
)
from agrolake.functions.calendar import calendar_parts, date_key
