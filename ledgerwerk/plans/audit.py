"""Audit-log jobs: the operator's report, the insertion-order history, summaries, triage."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwerk.operators import audit as ops
from ledgerwerk.schemas import HOURLY_PEAKS
from ledgerwerk.sources.tables import DetailLayer
from ledgerwerk.sources.warehouse import Warehouse


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every run with its duration, newest start first."""
    return ops.audit_report(DetailLayer(spark, data_dir).audit_log)


def audit_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole audit log in insertion order, with durations."""
    return ops.audit_history(DetailLayer(spark, data_dir).audit_log)


def audit_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per process: completed and failed runs, rows processed, typical and worst durations."""
    return ops.audit_run_summary(DetailLayer(spark, data_dir).audit_log)


def audit_failed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every failed run with the first line of its error message."""
    return ops.audit_failed_runs(DetailLayer(spark, data_dir).audit_log)


def overlapping_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every finished run with the runs that overlapped it; the peak of each clock hour is stored as a table."""
    logs, wh = DetailLayer(spark, data_dir).audit_log, Warehouse.for_data(spark, data_dir)
    by_hour = wh.stage(ops.runs_by_hour(logs))
    wh.replace_all(HOURLY_PEAKS, ops.hourly_peaks(by_hour))
    return ops.overlapping_runs(logs, by_hour)


OVERLAPPING_RUNS_SQL = """WITH r AS (
  SELECT log_id, process_name, start_time, end_time FROM etl_logs
  WHERE upper(trim(status)) IN ('COMPLETED', 'OK', 'SUCCESS', 'FAILED', 'ERROR') AND end_time >= start_time),
at_start AS (SELECT a.start_time AS instant, count(DISTINCT b.log_id) AS n
  FROM r a JOIN r b ON b.start_time <= a.start_time AND b.end_time >= a.start_time GROUP BY 1)
SELECT r.log_id, any_value(r.process_name) AS process_name, any_value(r.start_time) AS start_time,
  any_value(r.end_time) AS end_time,
  (SELECT count(*) - 1 FROM r o WHERE o.start_time <= any_value(r.end_time) AND o.end_time >= any_value(r.start_time)) AS overlapping,
  max(n) AS peak
FROM r JOIN at_start ON instant BETWEEN r.start_time AND r.end_time GROUP BY r.log_id"""

AUDIT_REPORT_SQL = """SELECT process_name, start_time, end_time, status, rows_processed,
  end_time - start_time AS duration, error_message FROM etl_logs ORDER BY start_time DESC"""

AUDIT_HISTORY_SQL = """SELECT log_id, process_name, start_time, end_time, status, rows_processed, error_message,
  end_time - start_time AS duration FROM etl_logs ORDER BY log_id"""

AUDIT_RUN_SUMMARY_SQL = """WITH c AS (
  SELECT regexp_replace(process_name, ' for [0-9]{4}-[0-9]{2}-[0-9]{2}$', '') AS process,
    CASE WHEN upper(trim(status)) = 'STARTED' THEN 'started'
         WHEN upper(trim(status)) IN ('COMPLETED', 'OK', 'SUCCESS') THEN 'completed'
         WHEN upper(trim(status)) IN ('FAILED', 'ERROR') THEN 'failed' ELSE 'other' END AS cls,
    rows_processed, start_time, end_time FROM etl_logs)
SELECT process, count(*) FILTER (WHERE cls = 'started') AS started,
  count(*) FILTER (WHERE cls = 'completed') AS completed, count(*) FILTER (WHERE cls = 'failed') AS failed,
  count(*) FILTER (WHERE cls = 'other') AS other,
  CAST(sum(rows_processed) FILTER (WHERE cls = 'completed') AS BIGINT) AS rows_processed,
  avg(epoch(end_time - start_time)) FILTER (WHERE cls IN ('completed', 'failed') AND end_time >= start_time)
    AS avg_seconds,
  max(epoch(end_time - start_time)) FILTER (WHERE cls IN ('completed', 'failed') AND end_time >= start_time)
    AS max_seconds
FROM c GROUP BY process"""

AUDIT_FAILED_RUNS_SQL = """SELECT log_id, process_name, start_time, status,
  trim(regexp_extract(error_message, '^[^\\r\\n]*', 0)) AS error_head
FROM etl_logs WHERE upper(trim(status)) IN ('FAILED', 'ERROR')"""
