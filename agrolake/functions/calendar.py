"""Calendar attributes of a date column."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def date_key(d: Column) -> Column:
    """The integer yyyyMMdd, month and day zero-padded (20230105)."""
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def calendar_parts(d: Column) -> list[Column]:
    """Year, quarter, month, day of month and year, day of week (Sunday 1),
    English weekday name and the yyyyMMdd key."""
    return [
        F.year(d).alias("year"),
        F.quarter(d).alias("quarter"),
        F.month(d).alias("month"),
        F.dayofmonth(d).alias("day_of_month"),
        F.dayofyear(d).alias("day_of_year"),
        F.dayofweek(d).alias("day_of_week"),
        F.date_format(d, "EEEE").alias("weekday_name"),
        date_key(d).alias("date_key"),
    ]
