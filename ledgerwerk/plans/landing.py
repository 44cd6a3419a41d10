"""Landing-area jobs: profile, check, clean and load the CSV extracts into the detail layer."""

from __future__ import annotations

import dataclasses
import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.errors import LedgerCheckError
from ledgerwerk.operators import ingest
from ledgerwerk.operators.rates import RateCalendar
from ledgerwerk.operators.report import report_period
from ledgerwerk.operators.turnover import TURNOVER_COLUMNS, account_turnover
from ledgerwerk.operators.versions import merge_versions
from ledgerwerk.plans.builder import SEED, MartBuilder
from ledgerwerk.schemas import (ACCOUNT_TURNOVER, DETAIL_TABLES, FT_BALANCE_F, FT_POSTING_F, INCREMENTAL_POSTINGS,
                                LOAD_PROGRESS, MD_ACCOUNT_D, MD_CURRENCY_D, MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S,
                                QUARANTINE, TableSpec)
from ledgerwerk.sources.landing import LandingArea, csv_folder_lines
from ledgerwerk.sources.tables import DetailLayer
from ledgerwerk.sources.warehouse import Run, Warehouse


APPENDED_TURNOVER = dataclasses.replace(ACCOUNT_TURNOVER, name="dm_account_turnover_appended",
                                        comment="turnover of the postings appended from landed files")


def _area(spark: SparkSession, data_dir: str, parse_once: bool = False) -> LandingArea:
    Warehouse.for_data(spark, data_dir)
    area = LandingArea(DetailLayer(spark, data_dir).landing)
    return area.materialize() if parse_once else area


def csv_dialect_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: target table, byte-order mark, delimiter and data lines."""
    return _area(spark, data_dir).files().select("file_name", "target_table", "has_bom", "delimiter",
                                                 "data_lines")


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed file: mapped columns missing from the header and unmapped extras."""
    return _area(spark, data_dir).header_check().select("file_name", "target_table", "missing_columns",
                                                        "extra_columns", "ok")


def csv_scan_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting extract line as raw text cells bound by the file's own header."""
    return _area(spark, data_dir).table_rows(FT_POSTING_F)


def normalize_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every mapped cell trimmed of surrounding white space, blanks and missing cells as null."""
    return ingest.typed_cells(_area(spark, data_dir)).select("file_name", "line_no", "column_name", "value")


def normalize_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every date cell parsed in the first accepted layout, with status ok, null or invalid."""
    cells = ingest.typed_cells(_area(spark, data_dir)).where(F.col("kind") == "date")
    return cells.select("file_name", "line_no", "column_name", "raw", F.col("date_value").alias("value"),
                        F.col("date_status").alias("status"))


def coerce_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every key, integer and amount cell as a number, unparsable text as null."""
    cells = ingest.typed_cells(_area(spark, data_dir)).where(F.col("kind").isin("integer", "amount"))
    return cells.select("file_name", "line_no", "column_name", "raw", F.col("number_value").alias("value"))


def _rejects(area: LandingArea) -> DataFrame:
    return ingest.rejected_lines(ingest.typed_cells(area)).select(
        "file_name", "line_no", "target_table", "column_name", "raw_value", "reason")


def reject_bad_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lines with an unreadable date, quarantined with the reason."""
    wh = Warehouse.for_data(spark, data_dir)
    with Run(wh, "QUARANTINE unreadable dates") as run:
        run.rows = wh.replace_all(QUARANTINE, _rejects(_area(spark, data_dir)))
    return wh.table(QUARANTINE).select("file_name", "line_no", "target_table", "column_name", "raw_value",
                                       "reason")


def check_not_null_and_length(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every NOT NULL and length violation in kept lines of header-passing files."""
    return ingest.constraint_violations(ingest.typed_cells(_area(spark, data_dir)))


def check_primary_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key values held by two or more landed lines of a keyed table."""
    return ingest.repeated_keys(_area(spark, data_dir, parse_once=True))


def landing_file_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """One loadability verdict per landed file."""
    area = _area(spark, data_dir, parse_once=True)
    files = area.header_check().select("file_name", "target_table", "delimiter", "data_lines",
                                       F.col("ok").alias("header_ok"))
    cells = ingest.typed_cells(area).checkpoint(eager=True)
    rejected = ingest.rejected_lines(cells).groupBy("file_name").agg(F.count(F.lit(1)).alias("rejected_lines"))
    violations = ingest.constraint_violations(cells).groupBy("file_name").agg(
        F.count(F.lit(1)).alias("violations"))
    repeats = (ingest.repeated_keys(area).select(F.explode("files").alias("file_name"))
               .groupBy("file_name").agg(F.count(F.lit(1)).alias("repeated_keys")))
    out = files.join(rejected, "file_name", "left").join(violations, "file_name", "left") \
        .join(repeats, "file_name", "left")
    zero = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("rejected_lines", "violations", "repeated_keys")]
    out = out.select("file_name", "target_table", "delimiter", "data_lines", "header_ok", *zero)
    return out.withColumn("loadable", F.col("header_ok") & (F.col("violations") == 0)
                          & (F.col("repeated_keys") == 0))


# -- loads ---------------------------------------------------------------------------

def load_table(wh: Warehouse, area: LandingArea, spec: TableSpec, rejects: DataFrame | None = None) -> dict:
    """Full-refresh load of one detail table from its landed files.

    The loaded rows replace the table in one overwrite; rejected lines go to
    quarantine; skipped files are reported; STARTED and COMPLETED or FAILED
    rows go to the audit log, and so does each skipped file with the failed check.
    A table with no loading file keeps its rows.  With `rejects`, the landing area's rejected lines are
    known already and the caller quarantines them.
    """
    process = f"LOAD_{spec.name}"
    log = wh.audit()
    start = dt.datetime.now()
    log.record(process, start, start, "STARTED")
    result = {"table_name": spec.name, "status": "FAILED", "rows_loaded": 0, "rows_rejected": 0,
              "files_skipped": 0, "error": None}
    try:
        rows, loaded, skipped = ingest.loading_files(area, spec)
        quarantine = rejects is None
        own = (_rejects(area) if quarantine else rejects).where(F.col("target_table") == spec.name)
        result["files_skipped"] = len(skipped)
        log.record_all([(f"{process} {name}", start, dt.datetime.now(), "FAILED", 0, f"skipped: {reason}")
                        for name, reason in sorted(skipped.items())])
        if not loaded and not skipped:
            raise RuntimeError(f"no landed file for {spec.name}")
        if not loaded:
            raise RuntimeError(f"no file of {spec.name} loads: " + "; ".join(f"{k}: {v}" for k, v in skipped.items()))
        result["rows_loaded"] = wh.replace_all(spec, rows.where(F.col("file_name").isin(loaded)))
        if quarantine:
            kept = wh.table(QUARANTINE).where(F.col("target_table") != spec.name)
            wh.replace_all(QUARANTINE, kept.unionByName(own))
        result["rows_rejected"] = own.count()
        result["status"] = "COMPLETED"
        log.record(process, start, dt.datetime.now(), "COMPLETED", result["rows_loaded"])
    except Exception as exc:
        result["error"] = str(exc)
        log.record(process, start, dt.datetime.now(), "FAILED", 0, result["error"])
    return result


def _load(spark: SparkSession, data_dir: str, spec: TableSpec) -> DataFrame:
    wh = Warehouse.for_data(spark, data_dir)
    result = load_table(wh, _area(spark, data_dir, parse_once=True), spec)
    if result["status"] != "COMPLETED":
        raise LedgerCheckError(f"{spec.name} was not loaded and keeps its rows: {result['error']}")
    return wh.table(spec).select(*spec.mapped_columns)


def load_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the postings table with every loading posting extract."""
    return _load(spark, data_dir, FT_POSTING_F)


def load_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the account table from its extracts with NOT NULL, length and key checks."""
    return _load(spark, data_dir, MD_ACCOUNT_D)


def merge_account_versions(wh: Warehouse, stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Merge delivered account versions into `stored` and make the result the stored account table, in one step."""
    with Run(wh, "MERGE_md_account_d") as run:
        run.rows = wh.replace_all(MD_ACCOUNT_D, merge_versions(stored, delivered))
    return wh.table(MD_ACCOUNT_D).select(*MD_ACCOUNT_D.column_names)


def load_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the source balances from their extracts with key and NOT NULL checks."""
    return _load(spark, data_dir, FT_BALANCE_F)


def load_exchange_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the exchange-rate intervals from their extract."""
    return _load(spark, data_dir, MD_EXCHANGE_RATE_D)


def load_currencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the currency dimension from its extract."""
    return _load(spark, data_dir, MD_CURRENCY_D)


def load_ledger_chart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace the twelve mapped columns of the chart of ledger accounts."""
    return _load(spark, data_dir, MD_LEDGER_ACCOUNT_S)


LAYER_RESULT = ("table_name string, status string, rows_loaded bigint, rows_rejected bigint, "
                "files_skipped bigint, error string")


def load_detail_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all six detail tables in order, stopping at the first table that fails."""
    wh = Warehouse.for_data(spark, data_dir)
    area = _area(spark, data_dir, parse_once=True)
    rejects, results = _rejects(area).checkpoint(eager=True), []
    with Run(wh, "LOAD_DETAIL_LAYER", log_start=True) as run:
        present = {r[0] for r in area.files().select("target_table").distinct().collect()}
        missing = [s.name for s in DETAIL_TABLES if s.name not in present]
        for spec in DETAIL_TABLES:
            if spec.name in missing:
                results.append({"table_name": spec.name, "status": "FAILED", "rows_loaded": 0, "rows_rejected": 0,
                                "files_skipped": 0, "error": f"no landed file for {spec.name}"})
                now = dt.datetime.now()
                wh.audit().record(f"LOAD_{spec.name}", now, now, "FAILED", 0, results[-1]["error"])
                break
            res = load_table(wh, area, spec, rejects)
            results.append(res)
            if res["status"] != "COMPLETED":
                break
        run.error = results[-1]["error"]
        attempted = [r["table_name"] for r in results if r["status"] == "COMPLETED"]
        kept = wh.table(QUARANTINE).where(~F.col("target_table").isin(attempted))
        wh.replace_all(QUARANTINE, kept.unionByName(rejects.where(F.col("target_table").isin(attempted))))
    rows = [tuple(r[k] for k in ("table_name", "status", "rows_loaded", "rows_rejected", "files_skipped", "error"))
            for r in results]
    return spark.createDataFrame(rows, LAYER_RESULT)


def append_posting_files(wh: Warehouse, area: LandingArea) -> None:
    """Append every posting file of the landing area that is not stored yet, each exactly once.

    All new files are written in one job, each into its own partition, and only then recorded as done.
    After a stop in between, the next run overwrites the same partitions and quarantines the same lines anew.
    """
    job, start = "incremental_posting_load", dt.datetime.now()
    done = {r[0] for r in wh.table(LOAD_PROGRESS).where(F.col("job") == job).select("item").collect()}
    rows, loaded, skipped = ingest.loading_files(area, FT_POSTING_F)
    log = wh.audit()
    log.record_all([(f"LOAD_INCREMENT {name}", start, dt.datetime.now(), "FAILED", 0, "skipped: " + skipped[name])
                    for name in sorted(set(skipped) - done)])
    new = [name for name in loaded if name not in done]
    if not new:
        return
    wh.replace_slices(INCREMENTAL_POSTINGS, rows.where(F.col("file_name").isin(new)), new)
    kept = wh.table(QUARANTINE).where(~F.col("file_name").isin(new))
    wh.replace_all(QUARANTINE, kept.unionByName(_rejects(area).where(F.col("file_name").isin(new))))
    counts = {r[0]: r[1] for r in wh.table(INCREMENTAL_POSTINGS).where(F.col("file_name").isin(new))
              .groupBy("file_name").count().collect()}
    end = dt.datetime.now()
    wh.append(LOAD_PROGRESS, wh.spark.createDataFrame([(job, name, counts.get(name, 0), end) for name in new],
                                                      LOAD_PROGRESS.schema))
    log.record_all([(f"LOAD_INCREMENT {name}", start, end, "COMPLETED", counts.get(name, 0), None) for name in new])


def incremental_posting_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """All postings appended from landed files so far, after appending the new ones."""
    wh = Warehouse.for_data(spark, data_dir)
    append_posting_files(wh, _area(spark, data_dir, parse_once=True))
    return wh.table(INCREMENTAL_POSTINGS).select("file_name", "oper_date", "credit_account_rk", "debet_account_rk",
                                                 "credit_amount", "debet_amount")


def turnover_after_increment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily turnover of all postings appended from landed files, after appending the new ones.

    Only the days that new files hold postings of are computed again.  A file counts as done once its days are
    stored, so a stopped run is made up for by the next.
    """
    wh, job, start = Warehouse.for_data(spark, data_dir), "turnover_after_increment", dt.datetime.now()
    append_posting_files(wh, _area(spark, data_dir, parse_once=True))
    progress, postings = wh.table(LOAD_PROGRESS), wh.table(INCREMENTAL_POSTINGS)
    appended, done = ({r[0] for r in progress.where(F.col("job") == j).select("item").collect()}
                      for j in ("incremental_posting_load", job))
    new = sorted(appended - done)
    if new:
        days = [r[0] for r in postings.where(F.col("file_name").isin(new) & F.col("oper_date").isNotNull())
                .select("oper_date").distinct().collect()]
        d = DetailLayer(spark, data_dir)
        with Run(wh, "TURNOVER_AFTER_INCREMENT") as run:
            rows = account_turnover(postings, d.accounts, RateCalendar(d.rates), F.col("oper_date").isin(days))
            run.rows = wh.replace_slices(APPENDED_TURNOVER, rows, days)
        wh.append(LOAD_PROGRESS, spark.createDataFrame([(job, name, 0, start) for name in new], LOAD_PROGRESS.schema))
    return wh.table(APPENDED_TURNOVER).select(*TURNOVER_COLUMNS)


def close_month_from_folder(spark: SparkSession, data_dir: str, folder: str, report_date: dt.date) -> DataFrame:
    """Load a delivered folder of CSV files and close the month before `report_date` with it.

    Posting files add to the postings of `data_dir`, each once however often the job runs; chart files replace
    the chart.  Accounts, source balances and rates come from `data_dir`.  Turnover, balances and the Form 101
    sheet are stored for this folder, and the sheet is returned.  The first failing step stops the job.
    """
    wh = Warehouse.for_data(spark, folder)
    first, last = report_period(report_date)
    with Run(wh, f"CLOSE_FROM_FILES for {report_date}"):
        area = LandingArea(csv_folder_lines(spark, folder)).materialize()
        append_posting_files(wh, area)
        chart = load_table(wh, area, MD_LEDGER_ACCOUNT_S)
        if chart["status"] != "COMPLETED":
            raise LedgerCheckError(f"the chart was not loaded: {chart['error']}")
        columns = FT_POSTING_F.column_names
        postings = DetailLayer(spark, data_dir).postings.select(*columns).unionByName(
            wh.table(INCREMENTAL_POSTINGS).select(*columns))
        b = MartBuilder(spark, data_dir, wh, loaded={"ft_posting_f": postings,
                                                     "md_ledger_account_s": wh.table(MD_LEDGER_ACCOUNT_S)})
        b.fill_snapshot(SEED)
        b.fill_turnover()
        b.fill_balances(SEED + dt.timedelta(days=1), last)
        b.fill_reports([report_date])
    return b.reports().where(F.col("from_date") == F.lit(first))


CSV_DIALECT_PROFILE_SQL = r"""WITH h AS (
  SELECT file_name, starts_with(line, chr(65279)) AS has_bom,
         regexp_replace(regexp_replace(line, '^' || chr(65279), ''), '\r$', '') AS header
  FROM landing_lines WHERE line_no = 1),
c AS (SELECT *, regexp_replace(header, '"[^"]*"', '', 'g') AS bare FROM h),
n AS (SELECT *, length(bare) - length(replace(bare, ',', '')) AS commas,
             length(bare) - length(replace(bare, chr(9), '')) AS tabs,
             length(bare) - length(replace(bare, '|', '')) AS pipes FROM c),
cnt AS (SELECT file_name, count(*) FILTER (WHERE line_no > 1) AS data_lines FROM landing_lines GROUP BY 1)
SELECT cnt.file_name,
  CASE WHEN cnt.file_name LIKE 'ft_balance_f%' THEN 'ft_balance_f' WHEN cnt.file_name LIKE 'ft_posting_f%' THEN 'ft_posting_f'
       WHEN cnt.file_name LIKE 'md_account_d%' THEN 'md_account_d' WHEN cnt.file_name LIKE 'md_currency_d%' THEN 'md_currency_d'
       WHEN cnt.file_name LIKE 'md_exchange_rate_d%' THEN 'md_exchange_rate_d'
       WHEN cnt.file_name LIKE 'md_ledger_account_s%' THEN 'md_ledger_account_s' END AS target_table,
  n.has_bom,
  CASE WHEN contains(n.header, ';') THEN ';' WHEN n.tabs > n.commas AND n.tabs >= n.pipes THEN chr(9)
       WHEN n.pipes > n.commas AND n.pipes > n.tabs THEN '|' ELSE ',' END AS delimiter,
  cnt.data_lines
FROM cnt LEFT JOIN n USING (file_name)"""
