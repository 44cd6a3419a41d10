"""Typing landed text cells: dates in five layouts, integers and amounts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted date layouts, tried in this order: day.month.year, year-month-day,
# day-month-year, yyyymmdd (exactly 8 digits), month/day/year; day and month
# take 1 or 2 digits, the year exactly 4.
DATE_LAYOUTS = ("d.M.yyyy", "yyyy-M-d", "d-M-yyyy", "yyyyMMdd", "M/d/yyyy")
DATE_SHAPE = r"^(\d{1,2}[.-]\d{1,2}[.-]\d{4}|\d{4}-\d{1,2}-\d{1,2}|\d{8}|\d{1,2}/\d{1,2}/\d{4})$"

INTEGER_PATTERN = r"^[+-]?\d+$"
AMOUNT_PATTERN = r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"


def is_null_word(value: Column) -> Column:
    return value.isNull() | (F.lower(value) == "null")


def parse_date(value: Column) -> Column:
    """The first layout that reads the text as a real calendar date, else null."""
    tries = [F.call_function("try_to_date", value, F.lit(fmt)) for fmt in DATE_LAYOUTS]
    return F.when(value.rlike(DATE_SHAPE), F.coalesce(*tries))


def date_status(value: Column) -> Column:
    """'null' for blank or the word null, 'ok' when a layout reads it, else 'invalid'."""
    return (F.when(is_null_word(value), F.lit("null"))
            .when(parse_date(value).isNotNull(), F.lit("ok"))
            .otherwise(F.lit("invalid")))


def parse_integer(value: Column) -> Column:
    """Optional sign and digits; anything else ('12.5', '1e3', 'x1') is null."""
    return F.when(value.rlike(INTEGER_PATTERN), value.try_cast("long"))


def parse_amount(value: Column, dtype: str = "decimal(38,8)") -> Column:
    """A finite decimal number ('1e3' is 1000), rounded half away from zero to 8 places."""
    return F.when(value.rlike(AMOUNT_PATTERN), value.try_cast(dtype))
