"""Building the marts in dependency order: snapshot, turnover, balances, Form 101.

`MartBuilder` owns one warehouse per data folder.  Each step computes its
rows from the stored inputs of the previous step, replaces its slices, and
appends an audit row; the returned DataFrames read the stored tables, so a
downstream step never recomputes an upstream one.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.operators.balances import balance_day, balance_spans, days_by_month, opening_snapshot
from ledgerwerk.operators.rates import RateCalendar
from ledgerwerk.operators.report import REPORT_COLUMNS, form_101, report_period
from ledgerwerk.operators.turnover import TURNOVER_COLUMNS, account_turnover
from ledgerwerk.schemas import ACCOUNT_BALANCE, ACCOUNT_TURNOVER, F101_ROUND_F, LOAD_PROGRESS
from ledgerwerk.sources.tables import DetailLayer
from ledgerwerk.sources.warehouse import Run, Warehouse

SEED = dt.date(2017, 12, 31)
SPAN_END = dt.date(2018, 6, 30)
BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]

#: Progress rows under this name tell which input the stored marts were built from, and through which day.
HISTORY, STALE = "mart_history", "stale"
INPUTS = ("ft_posting_f", "ft_balance_f", "md_account_d", "md_exchange_rate_d")


def day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


class MartBuilder:
    def __init__(self, spark: SparkSession, data_dir: str, warehouse: Warehouse | None = None,
                 postings_filter=None, loaded: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.detail = DetailLayer(spark, data_dir, loaded or {})
        self.postings_filter = postings_filter
        self.wh = warehouse or Warehouse.for_data(spark, data_dir)
        self._rates: RateCalendar | None = None

    @property
    def postings(self) -> DataFrame:
        p = self.detail.postings
        return p if self.postings_filter is None else p.where(self.postings_filter)

    @property
    def rates(self) -> RateCalendar:
        if self._rates is None:
            self._rates = RateCalendar(self.detail.rates)
        return self._rates

    # -- stored marts --------------------------------------------------------
    def turnover(self) -> DataFrame:
        return self.wh.table(ACCOUNT_TURNOVER).select(*TURNOVER_COLUMNS)

    def balances(self) -> DataFrame:
        return self.wh.table(ACCOUNT_BALANCE).select(*BALANCE_COLUMNS)

    def reports(self) -> DataFrame:
        return self.wh.table(F101_ROUND_F).select(*REPORT_COLUMNS)

    # -- steps ---------------------------------------------------------------
    def fill_snapshot(self, seed: dt.date = SEED) -> int:
        with Run(self.wh, f"P_FILL_ACCOUNT_BALANCE for {seed}") as run:
            rows = opening_snapshot(self.detail.balances, self.detail.accounts, self.rates, seed)
            run.rows = self.wh.replace_slices(ACCOUNT_BALANCE, rows, [seed])
        return run.rows

    def posting_days(self, first: dt.date | None = None, last: dt.date | None = None) -> list[dt.date]:
        """Distinct posting days (one row per calendar day reaches the Spark driver)."""
        p = self.postings.select("oper_date")
        if first:
            p = p.where(F.col("oper_date") >= F.lit(first))
        if last:
            p = p.where(F.col("oper_date") <= F.lit(last))
        return sorted(r[0] for r in p.distinct().collect())

    def fill_turnover(self, first: dt.date | None = None, last: dt.date | None = None,
                      days: list[dt.date] | None = None) -> list[dt.date]:
        """Recompute turnover for every posting day in the bounds (or the given days)."""
        if days is None:
            days = self.posting_days(first, last)
            cond = None
            if first:
                cond = F.col("oper_date") >= F.lit(first)
            if last:
                upper = F.col("oper_date") <= F.lit(last)
                cond = upper if cond is None else (cond & upper)
        else:
            cond = F.col("oper_date").isin(days)
        with Run(self.wh, "P_FILL_ACCOUNT_TURNOVER") as run:
            rows = account_turnover(self.postings, self.detail.accounts, self.rates, cond, sorted({d.month for d in days}))
            run.rows = self.wh.replace_slices(ACCOUNT_TURNOVER, rows, days, arranged=True)
        return days

    def fill_balances(self, first: dt.date, last: dt.date) -> int:
        """Balances for first..last from the stored balances of first-1 and stored turnover."""
        seed = first - dt.timedelta(days=1)
        with Run(self.wh, f"P_FILL_ACCOUNT_BALANCE for {first}..{last}") as run:
            stored, turnover = self.balances(), self.turnover().where(F.col("on_date").between(F.lit(first), F.lit(last)))
            spans = balance_spans(stored.where(F.col("on_date") == F.lit(seed)), turnover, self.detail.accounts, seed, last,
                                  moves=turnover.count())
            days = days_by_month(spans, self.detail.accounts.count())
            run.rows = self.wh.replace_slices(ACCOUNT_BALANCE, days, day_range(first, last), arranged=True)
        return run.rows

    def fill_balance_day(self, day: dt.date) -> int:
        with Run(self.wh, f"P_FILL_ACCOUNT_BALANCE for {day}") as run:
            rows = balance_day(self.balances(), self.turnover(), self.detail.accounts, day)
            run.rows = self.wh.replace_slices(ACCOUNT_BALANCE, rows, [day])
        return run.rows

    def fill_reports(self, report_dates) -> list[dt.date]:
        """Form 101 for each report date from the stored marts: one slice and one audit row per period."""
        periods = {r: report_period(r)[0] for r in report_dates}
        log, start = self.wh.audit(), dt.datetime.now()
        try:
            rows = form_101(self.balances(), self.turnover(), self.detail.accounts, self.detail.ledger, report_dates)
            self.wh.replace_slices(F101_ROUND_F, rows, list(periods.values()))
            counts = {r[0]: r[1] for r in self.reports().where(F.col("from_date").isin(list(periods.values())))
                      .groupBy("from_date").count().collect()}
        except Exception as exc:
            log.record_all([(f"FILL_F101_ROUND_F for {r}", start, dt.datetime.now(), "FAILED", None, str(exc))
                            for r in report_dates])
            raise
        log.record_all([(f"FILL_F101_ROUND_F for {r}", start, dt.datetime.now(), "COMPLETED", counts.get(first, 0), None)
                        for r, first in periods.items()])
        return list(periods.values())

    def log_slices(self, process: str, rows: DataFrame, days: list[dt.date], start: dt.datetime) -> None:
        """One audit row for each of `days` that was rebuilt since `start`, with the rows that it now holds."""
        counts = dict(rows.where(F.col("on_date").isin(days)).groupBy("on_date").count().collect())
        end = dt.datetime.now()
        self.wh.audit().record_all([(f"{process} for {d}", start, end, "COMPLETED", counts.get(d, 0), None) for d in days])

    # -- what the stored marts were built from ---------------------------------
    def fingerprint(self) -> str:
        """Changes whenever a file of the input tables is added, removed, resized or rewritten."""
        files = [self.spark.read.format("binaryFile").option("recursiveFileLookup", "true")
                 .load(f"{self.detail.data_dir.rstrip('/')}/{name}.parquet") for name in INPUTS]
        every = reduce(DataFrame.unionAll, [f.select("path", "length", "modificationTime") for f in files])
        found = every.agg(F.count("*"), F.expr("bit_xor(xxhash64(path, length, modificationTime))")).first()
        return f"{found[0]}:{found[1]}"

    def _history(self) -> DataFrame:
        return self.wh.table(LOAD_PROGRESS).where(F.col("job") == HISTORY)

    def job_key(self, job: str) -> str:
        """`job` on this input, since the stored marts were last marked stale; progress is kept under it."""
        return f"{job} of {self.fingerprint()}.{self._history().where(F.col('item') == STALE).count()}"

    def _note(self, item: str) -> None:
        row = [(HISTORY, item, 0, dt.datetime.now())]
        self.wh.append(LOAD_PROGRESS, self.spark.createDataFrame(row, LOAD_PROGRESS.schema))

    def ensure_history(self, last: dt.date = SPAN_END) -> None:
        """Snapshot, turnover of every posting day and balances through `last`, unless stored for this input."""
        latest = self._history().orderBy(F.desc(LOAD_PROGRESS.columns[-1].name)).select("item").first()
        built = self.fingerprint()
        if latest and latest[0].startswith(built + " ") and dt.date.fromisoformat(latest[0].split(" ")[1]) >= last:
            return
        self.fill_snapshot(SEED)
        self.fill_turnover()
        self.fill_balances(SEED + dt.timedelta(days=1), last)
        self._note(f"{built} {last}")

    def forget(self) -> None:
        """Mark the stored marts as not built from the whole input."""
        self._note(STALE)
