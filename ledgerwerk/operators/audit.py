"""Reports over the audit log of job runs."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwerk.functions.status import duration, is_failed, process_of, seconds_between, status_class


def audit_report(logs: DataFrame) -> DataFrame:
    """Every run with its duration, newest start first."""
    return (logs.select("process_name", "start_time", "end_time", "status", "rows_processed",
                        duration(F.col("start_time"), F.col("end_time")).alias("duration"), "error_message")
            .orderBy(F.col("start_time").desc()))


def audit_history(logs: DataFrame) -> DataFrame:
    """The whole log in insertion (log_id) order, with durations."""
    return (logs.select("log_id", "process_name", "start_time", "end_time", "status", "rows_processed",
                        "error_message", duration(F.col("start_time"), F.col("end_time")).alias("duration"))
            .orderBy("log_id"))


def audit_run_summary(logs: DataFrame) -> DataFrame:
    """Per process: runs by status class, rows processed, mean and worst duration."""
    cls = status_class(F.col("status"))
    finished = cls.isin("completed", "failed") & F.col("end_time").isNotNull() \
        & (F.col("end_time") >= F.col("start_time"))
    secs = F.when(finished, seconds_between(F.col("start_time"), F.col("end_time")))
    return (logs.select(process_of(F.col("process_name")).alias("process"), cls.alias("cls"),
                        "rows_processed", secs.alias("secs"))
            .groupBy("process")
            .agg(*[F.count_if(F.col("cls") == c).alias(c) for c in ("started", "completed", "failed", "other")],
                 F.sum(F.when(F.col("cls") == "completed", F.col("rows_processed"))).cast("long")
                 .alias("rows_processed"),
                 F.avg("secs").alias("avg_seconds"), F.max("secs").alias("max_seconds")))


def audit_failed_runs(logs: DataFrame) -> DataFrame:
    """Failed runs with the first line of the error message."""
    head = F.trim(F.regexp_extract(F.col("error_message"), r"^[^\r\n]*", 0))
    return logs.where(is_failed(F.col("status"))).select(
        "log_id", "process_name", "start_time", "status",
        F.when(F.col("error_message").isNotNull(), head).alias("error_head"))


def runs_by_hour(logs: DataFrame) -> DataFrame:
    """Finished runs once for each clock hour that they touch, with what overlaps them in it.

    `others` counts the runs under way when a run starts (in the hour of its start) and those that start later in the hour while
    it lasts, so its sum over the hours is the number of all runs that overlap it.  `peak` is the most runs, itself
    included, under way at one instant of the run in that hour.  Both ends belong to a run.  Runs without an end,
    or with one before the start, are left out.
    """
    hour = 3_600_000_000
    start, end = (F.unix_micros(F.col(c).cast("timestamp")) for c in ("start_time", "end_time"))
    finished = status_class(F.col("status")).isin("completed", "failed") & (F.col("end_time") >= F.col("start_time"))
    runs = logs.where(finished).select("log_id", start.alias("start"), end.alias("end"))
    touched = runs.withColumn("hour", F.explode(F.sequence(F.floor(F.col("start") / hour), F.floor(F.col("end") / hour))))

    def sweep(group: pa.Table) -> pa.Table:
        begun, end, log_id, hours = (np.array(group.column(c)) for c in ("start", "end", "log_id", "hour"))
        start = np.maximum(begun, hours * hour)
        order = np.lexsort((log_id, begun, start))
        begun, start, end, log_id = begun[order], start[order], end[order], log_id[order]
        under_way = np.arange(len(start)) - np.searchsorted(np.sort(end), start)
        after = np.searchsorted(start, end, side="right")
        carried = np.count_nonzero(begun < start)
        others = after - np.maximum(np.arange(len(start)) + 1, carried) + np.where(begun == start, under_way, 0)
        # The most of each stretch from a start to the last start before the end.
        first = np.searchsorted(start, start)
        edges = np.column_stack([first, after]).ravel()
        peak = np.maximum.reduceat(np.append(under_way + 1, 0), edges)[::2]
        return pa.table({"log_id": log_id, "hour": hours, "others": others, "peak": peak})

    return touched.groupBy("hour").applyInArrow(sweep, "log_id long, hour long, others long, peak long")


def overlapping_runs(logs: DataFrame, by_hour: DataFrame) -> DataFrame:
    """Every finished run with the number of runs that overlap it and the most under way at one instant of it."""
    found = by_hour.groupBy("log_id").agg(F.sum("others").alias("overlapping"), F.max("peak").alias("peak"))
    return logs.join(found, "log_id").select("log_id", "process_name", "start_time", "end_time", "overlapping", "peak")


def hourly_peaks(by_hour: DataFrame) -> DataFrame:
    """The most runs under way at one instant of each clock hour that any run touches."""
    return by_hour.groupBy("hour").agg(F.max("peak").alias("peak")).select(
        F.timestamp_seconds(F.col("hour") * 3600).cast("timestamp_ntz").alias("hour"), "peak")
