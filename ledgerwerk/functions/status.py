"""Audit-log vocabulary: run status classes and process names without their date."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Status spellings the log holds, by class (compared trimmed and upper-cased).
STARTED = ("STARTED",)
COMPLETED = ("COMPLETED", "OK", "SUCCESS")
FAILED = ("FAILED", "ERROR")


def status_class(status: Column) -> Column:
    s = F.upper(F.trim(status))
    return (F.when(s.isin(*STARTED), F.lit("started"))
            .when(s.isin(*COMPLETED), F.lit("completed"))
            .when(s.isin(*FAILED), F.lit("failed"))
            .otherwise(F.lit("other")))


def is_failed(status: Column) -> Column:
    return F.coalesce(F.upper(F.trim(status)).isin(*FAILED), F.lit(False))


def process_of(process_name: Column) -> Column:
    """'P_FILL_ACCOUNT_BALANCE for 2018-03-05' -> 'P_FILL_ACCOUNT_BALANCE'."""
    return F.regexp_replace(process_name, r" for \d{4}-\d{2}-\d{2}$", "")


def duration(start: Column, end: Column) -> Column:
    """end - start as a day-to-second interval (null when either is null)."""
    return end - start


def seconds_between(start: Column, end: Column) -> Column:
    micros = F.unix_micros(end.cast("timestamp")) - F.unix_micros(start.cast("timestamp"))
    return micros.cast("double") / 1e6
