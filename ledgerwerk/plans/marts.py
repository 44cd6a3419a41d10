"""Mart jobs: daily turnover, opening snapshot, balances and the Form 101 sheet.

Each `*_SQL` constant states, in plain SQL over the detail tables, what the
job of the same name returns; the tests run it in DuckDB and compare.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.operators.report import (KEYS, REPORT_COLUMNS, _info, consistency_check, form_101_strict as
                                         strict_sheet, ledger_balances, ledger_turnovers, report_period, with_subtotals)
from ledgerwerk.operators.balances import opening_snapshot as snapshot_rows
from ledgerwerk.operators.turnover import TURNOVER_COLUMNS, account_turnover as turnover_rows
from ledgerwerk.operators.turnover import account_turnover_strict as strict_rows
from ledgerwerk.plans.builder import BALANCE_COLUMNS, SEED, SPAN_END, MartBuilder, day_range
from ledgerwerk.schemas import ACCOUNT_BALANCE
from ledgerwerk.sources.tables import DetailLayer
from ledgerwerk.sources.warehouse import Run, Warehouse

BALANCE_DAY = dt.date(2018, 3, 1)
REPORT_DATE = dt.date(2018, 2, 1)
CLOSE_DATE = dt.date(2018, 4, 1)
ALL_REPORT_DATES = [dt.date(2018, m, 1) for m in range(2, 8)]

# -- SQL building blocks -------------------------------------------------------

RATE_SQL = """COALESCE((SELECT arg_max(x.reduced_cource, x.data_actual_date) FROM md_exchange_rate_d x
      WHERE x.currency_rk = {cur} AND x.reduced_cource IS NOT NULL AND x.data_actual_date <= {day}
        AND (x.data_actual_end_date IS NULL OR {day} <= x.data_actual_end_date)), 1)"""

TURNOVER_CTE = f"""
legs AS (
  SELECT oper_date AS on_date, credit_account_rk AS account_rk,
         CAST(credit_amount AS DECIMAL(23,8)) AS c, CAST(NULL AS DECIMAL(23,8)) AS d FROM ft_posting_f
  UNION ALL
  SELECT oper_date, debet_account_rk, NULL, CAST(debet_amount AS DECIMAL(23,8)) FROM ft_posting_f),
sums AS (
  SELECT on_date, account_rk, CAST(SUM(c) AS DECIMAL(23,8)) AS credit_amount,
         CAST(SUM(d) AS DECIMAL(23,8)) AS debet_amount
  FROM legs GROUP BY on_date, account_rk),
rated AS (
  SELECT s.*, {RATE_SQL.format(cur='a.currency_rk', day='s.on_date')} AS rate
  FROM sums s JOIN md_account_d a ON a.account_rk = s.account_rk),
turnover AS (
  SELECT on_date, account_rk, credit_amount,
         CAST(ROUND(credit_amount * rate, 8) AS DECIMAL(23,8)) AS credit_amount_rub,
         debet_amount, CAST(ROUND(debet_amount * rate, 8) AS DECIMAL(23,8)) AS debet_amount_rub
  FROM rated WHERE COALESCE(credit_amount, debet_amount, -1) > 0)"""

SNAPSHOT_CTE = f"""
snapshot AS (
  SELECT b.on_date, b.account_rk, CAST(b.balance_out AS DECIMAL(23,8)) AS balance_out,
         CAST(ROUND(CAST(b.balance_out AS DECIMAL(23,8))
              * {RATE_SQL.format(cur='b.currency_rk', day='b.on_date')}, 2) AS DECIMAL(23,8)) AS balance_out_rub
  FROM ft_balance_f b JOIN md_account_d a ON a.account_rk = b.account_rk
  WHERE b.on_date = DATE '2017-12-31')"""

BALANCE_CTE = """
tv AS (
  SELECT on_date, account_rk, MAX(debet_amount) AS dd, MAX(credit_amount) AS cc,
         MAX(debet_amount_rub) AS dr, MAX(credit_amount_rub) AS cr
  FROM turnover GROUP BY on_date, account_rk),
bal(on_date, account_rk, balance_out, balance_out_rub) AS (
  SELECT DATE '2017-12-31', account_rk, MAX(balance_out), MAX(balance_out_rub) FROM snapshot GROUP BY account_rk
  UNION ALL
  SELECT CAST(b.on_date + 1 AS DATE), v.account_rk,
         CAST(ROUND(b.balance_out + (CASE WHEN v.char_type = 'А' THEN 1 ELSE -1 END)
                    * (COALESCE(t.dd, 0) - COALESCE(t.cc, 0)), 2) AS DECIMAL(23,8)),
         CAST(ROUND(b.balance_out_rub + (CASE WHEN v.char_type = 'А' THEN 1 ELSE -1 END)
                    * (COALESCE(t.dr, 0) - COALESCE(t.cr, 0)), 2) AS DECIMAL(23,8))
  FROM bal b
  JOIN md_account_d v ON v.account_rk = b.account_rk
       AND CAST(b.on_date + 1 AS DATE) BETWEEN v.data_actual_date AND v.data_actual_end_date
  LEFT JOIN tv t ON t.account_rk = v.account_rk AND t.on_date = CAST(b.on_date + 1 AS DATE)
  WHERE b.on_date < DATE '2018-06-30'),
balances AS (
  SELECT * FROM snapshot UNION ALL SELECT * FROM bal WHERE on_date > DATE '2017-12-31')"""

ACCOUNT_TURNOVER_SQL = f"""WITH {TURNOVER_CTE}
SELECT on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub FROM turnover"""

OPENING_BALANCE_SNAPSHOT_SQL = f"""WITH {SNAPSHOT_CTE}
SELECT on_date, account_rk, balance_out, balance_out_rub FROM snapshot"""

ACCOUNT_BALANCE_RANGE_SQL = f"""WITH RECURSIVE {TURNOVER_CTE}, {SNAPSHOT_CTE}, {BALANCE_CTE}
SELECT on_date, account_rk, balance_out, balance_out_rub FROM bal WHERE on_date > DATE '2017-12-31'"""

ACCOUNT_BALANCE_DAY_SQL = f"""WITH RECURSIVE {TURNOVER_CTE}, {SNAPSHOT_CTE}, {BALANCE_CTE}
SELECT on_date, account_rk, balance_out, balance_out_rub FROM bal WHERE on_date = DATE '2018-03-01'"""

INFO_CTE = """
info AS (
  SELECT a.account_rk, SUBSTRING(a.account_number, 1, 5) AS ledger_account, l.chapter,
         a.char_type AS characteristic, a.currency_code IN ('810', '643') AS is_rub
  FROM md_account_d a
  LEFT JOIN md_ledger_account_s l ON CAST(SUBSTRING(a.account_number, 1, 5) AS INTEGER) = l.ledger_account)"""


def _split(value: str, prefix: str) -> str:
    return (f"CAST(SUM(CASE WHEN i.is_rub THEN {value} ELSE 0 END) AS DECIMAL(23,8)) AS {prefix}_rub, "
            f"CAST(SUM(CASE WHEN i.is_rub THEN 0 ELSE {value} END) AS DECIMAL(23,8)) AS {prefix}_val, "
            f"CAST(SUM({value}) AS DECIMAL(23,8)) AS {prefix}_total")


def _form_101_sql(from_date: str, to_date: str, opening_day: str) -> str:
    return f"""WITH RECURSIVE {TURNOVER_CTE}, {SNAPSHOT_CTE}, {BALANCE_CTE}, {INFO_CTE},
opening AS (
  SELECT i.ledger_account, i.chapter, i.characteristic, {_split('b.balance_out_rub', 'balance_in')}
  FROM balances b JOIN info i ON i.account_rk = b.account_rk
  WHERE b.on_date = DATE '{opening_day}' GROUP BY 1, 2, 3),
closing AS (
  SELECT i.ledger_account, i.chapter, i.characteristic, {_split('b.balance_out_rub', 'balance_out')}
  FROM balances b JOIN info i ON i.account_rk = b.account_rk
  WHERE b.on_date = DATE '{to_date}' GROUP BY 1, 2, 3),
turns AS (
  SELECT i.ledger_account, i.chapter, i.characteristic, {_split('t.debet_amount_rub', 'turn_deb')},
         {_split('t.credit_amount_rub', 'turn_cre')}
  FROM turnover t JOIN info i ON i.account_rk = t.account_rk
  WHERE t.on_date BETWEEN DATE '{from_date}' AND DATE '{to_date}' GROUP BY 1, 2, 3)
SELECT DATE '{from_date}' AS from_date, DATE '{to_date}' AS to_date, o.chapter, o.ledger_account,
       o.characteristic, o.balance_in_rub, o.balance_in_val, o.balance_in_total,
       t.turn_deb_rub, t.turn_deb_val, t.turn_deb_total, t.turn_cre_rub, t.turn_cre_val, t.turn_cre_total,
       c.balance_out_rub, c.balance_out_val, c.balance_out_total
FROM opening o JOIN closing c ON c.ledger_account = o.ledger_account
LEFT JOIN turns t ON t.ledger_account = o.ledger_account"""


FORM_101_REPORT_SQL = _form_101_sql("2018-01-01", "2018-01-31", "2017-12-31")
NIGHTLY_CLOSE_SQL = _form_101_sql("2018-03-01", "2018-03-31", "2018-02-28")

# -- jobs ----------------------------------------------------------------------


def account_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily credit/debit turnover per account version for every posting day, stored and audited."""
    b = MartBuilder(spark, data_dir)
    days = b.fill_turnover()
    return b.turnover().where(F.col("on_date").isin(days))


def account_turnover_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily turnover through the account version valid on each day; one row per account-day."""
    b = MartBuilder(spark, data_dir)
    return strict_rows(b.detail.postings, b.detail.accounts, b.rates)


def opening_balance_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed the balance mart on 2017-12-31 from the source balances."""
    b = MartBuilder(spark, data_dir)
    b.fill_snapshot(SEED)
    return b.balances().where(F.col("on_date") == F.lit(SEED))


def account_balance_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily balances of every valid account from 2018-01-01 to 2018-06-30."""
    b = MartBuilder(spark, data_dir)
    b.ensure_history(SPAN_END)
    return b.balances().where(F.col("on_date").between(F.lit(SEED + dt.timedelta(days=1)), F.lit(SPAN_END)))


def account_balance_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The daily balance step for 2018-03-01 from the stored balances of 2018-02-28."""
    b = MartBuilder(spark, data_dir)
    b.ensure_history(BALANCE_DAY - dt.timedelta(days=1))
    b.fill_balance_day(BALANCE_DAY)
    return b.balances().where(F.col("on_date") == F.lit(BALANCE_DAY))


def form_101_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form 101 for report date 2018-02-01 (January 2018)."""
    b = MartBuilder(spark, data_dir)
    from_date, to_date = report_period(REPORT_DATE)
    b.ensure_history(to_date)
    b.fill_reports([REPORT_DATE])
    return b.reports().where(F.col("from_date") == F.lit(from_date))


def nightly_close(spark: SparkSession, data_dir: str, report_date=CLOSE_DATE) -> DataFrame:
    """Month close for `report_date`: snapshot, turnover and balances through the month end, then Form 101."""
    b = MartBuilder(spark, data_dir)
    from_date, to_date = report_period(report_date)
    with Run(b.wh, f"NIGHTLY_CLOSE for {report_date}"):
        b.fill_snapshot(SEED)
        b.fill_turnover(last=to_date)
        b.fill_balances(SEED + dt.timedelta(days=1), to_date)
        b.fill_reports([report_date])
    return b.reports().where(F.col("from_date") == F.lit(from_date))


def form_101_all_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form 101 for every month January-June 2018 in one job over the whole history."""
    b = MartBuilder(spark, data_dir)
    b.ensure_history(SPAN_END)
    froms = b.fill_reports(ALL_REPORT_DATES)
    return b.reports().where(F.col("from_date").isin(froms))


def _history(spark: SparkSession, data_dir: str) -> MartBuilder:
    b = MartBuilder(spark, data_dir)
    b.ensure_history(SPAN_END)
    return b


def form_101_strict(spark: SparkSession, data_dir: str, report_dates=(REPORT_DATE,)) -> DataFrame:
    """Form 101 with versions valid on each date and a full join of the three parts."""
    b = _history(spark, data_dir)
    turns = strict_rows(b.detail.postings, b.detail.accounts, b.rates)
    return strict_sheet(b.balances(), turns, b.detail.accounts, b.detail.ledger, list(report_dates)) \
        .select(*REPORT_COLUMNS)


def form_101_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strict sheets of all months with subtotals per first-order account, section and chapter."""
    sheet = Warehouse.for_data(spark, data_dir).stage(form_101_strict(spark, data_dir, ALL_REPORT_DATES))
    return with_subtotals(sheet, DetailLayer(spark, data_dir).ledger)


def form_101_consistency_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every strict sheet row of 2018-02-01..2018-07-01: split sums and opening +- turnover = closing."""
    return consistency_check(form_101_strict(spark, data_dir, ALL_REPORT_DATES))


def ledger_opening_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balances of January 2018 per ledger, chapter and side (the seed snapshot)."""
    b = MartBuilder(spark, data_dir)
    snap = snapshot_rows(b.detail.balances, b.detail.accounts, b.rates, SEED)
    info = _info(b.detail.accounts, b.detail.ledger)
    return ledger_balances(snap, info, {SEED: dt.date(2018, 1, 1)}, "balance_in").drop("from_date")


def ledger_period_turnovers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Debit and credit turnover of January 2018 per ledger, chapter and side."""
    b = MartBuilder(spark, data_dir)
    first, last = report_period(REPORT_DATE)
    turns = turnover_rows(b.detail.postings, b.detail.accounts, b.rates,
                          F.col("oper_date").between(F.lit(first), F.lit(last)))
    info = _info(b.detail.accounts, b.detail.ledger)
    return ledger_turnovers(turns, info, [first]).drop("from_date")


def ledger_closing_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Closing balances of January 2018 per ledger, chapter and side."""
    b = _history(spark, data_dir)
    first, last = report_period(REPORT_DATE)
    info = _info(b.detail.accounts, b.detail.ledger)
    return ledger_balances(b.balances(), info, {last: first}, "balance_out").drop("from_date")


LEDGER_OPENING_BALANCES_SQL = f"""WITH {SNAPSHOT_CTE}, {INFO_CTE}
SELECT i.ledger_account, i.chapter, i.characteristic, {_split('b.balance_out_rub', 'balance_in')}
FROM snapshot b JOIN info i ON i.account_rk = b.account_rk GROUP BY 1, 2, 3"""

LEDGER_PERIOD_TURNOVERS_SQL = f"""WITH {TURNOVER_CTE}, {INFO_CTE}
SELECT i.ledger_account, i.chapter, i.characteristic, {_split('t.debet_amount_rub', 'turn_deb')},
       {_split('t.credit_amount_rub', 'turn_cre')}
FROM turnover t JOIN info i ON i.account_rk = t.account_rk
WHERE t.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31' GROUP BY 1, 2, 3"""

LEDGER_CLOSING_BALANCES_SQL = f"""WITH RECURSIVE {TURNOVER_CTE}, {SNAPSHOT_CTE}, {BALANCE_CTE}, {INFO_CTE}
SELECT i.ledger_account, i.chapter, i.characteristic, {_split('b.balance_out_rub', 'balance_out')}
FROM balances b JOIN info i ON i.account_rk = b.account_rk
WHERE b.on_date = DATE '2018-01-31' GROUP BY 1, 2, 3"""

STRICT_TURNOVER_CTE = f"""
strict_rated AS (
  SELECT s.*, {RATE_SQL.format(cur='a.currency_rk', day='s.on_date')} AS rate
  FROM sums s JOIN md_account_d a ON a.account_rk = s.account_rk
       AND s.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date),
strict_turnover AS (
  SELECT on_date, account_rk, credit_amount,
         CAST(ROUND(credit_amount * rate, 8) AS DECIMAL(23,8)) AS credit_amount_rub,
         debet_amount, CAST(ROUND(debet_amount * rate, 8) AS DECIMAL(23,8)) AS debet_amount_rub
  FROM strict_rated WHERE credit_amount IS NOT NULL OR debet_amount IS NOT NULL)"""

ACCOUNT_TURNOVER_STRICT_SQL = f"""WITH {TURNOVER_CTE}, {STRICT_TURNOVER_CTE}
SELECT on_date, account_rk, credit_amount, credit_amount_rub, debet_amount, debet_amount_rub FROM strict_turnover"""


def _strict_part(rows: str, day: str, measures: list[tuple[str, str]], where: str,
                 period: str | None = None) -> str:
    rub = "a.currency_code IN ('810', '643')"
    sums = ",\n         ".join(_split(v, p).replace("i.is_rub", rub) for v, p in measures)
    return f"""
  SELECT {period or f"DATE_TRUNC('month', {day})::DATE"} AS from_date,
         SUBSTRING(a.account_number, 1, 5) AS ledger_account, l.chapter, a.char_type AS characteristic,
         {sums}
  FROM {rows} x
  JOIN md_account_d a ON a.account_rk = x.account_rk AND {day} BETWEEN a.data_actual_date AND a.data_actual_end_date
  LEFT JOIN md_ledger_account_s l ON l.ledger_account = CAST(SUBSTRING(a.account_number, 1, 5) AS INTEGER)
       AND l.start_date <= {day} AND (l.end_date IS NULL OR {day} <= l.end_date)
  WHERE {where}
  GROUP BY 1, 2, 3, 4"""


def _form_101_strict_sql(months: list[str]) -> str:
    month_list = ", ".join(f"DATE '{m}'" for m in months)
    opening = _strict_part("(SELECT CAST(on_date + 1 AS DATE) AS next_day, * FROM one_balance)", "x.on_date",
                           [("x.balance_out_rub", "balance_in")], f"x.next_day IN ({month_list})", "x.next_day")
    closing = _strict_part("one_balance", "x.on_date", [("x.balance_out_rub", "balance_out")],
                           f"x.on_date = LAST_DAY(x.on_date) AND DATE_TRUNC('month', x.on_date)::DATE IN ({month_list})")
    turns = _strict_part("strict_turnover", "x.on_date",
                         [("x.debet_amount_rub", "turn_deb"), ("x.credit_amount_rub", "turn_cre")],
                         f"DATE_TRUNC('month', x.on_date)::DATE IN ({month_list})")
    return f"""WITH RECURSIVE {TURNOVER_CTE}, {STRICT_TURNOVER_CTE}, {SNAPSHOT_CTE}, {BALANCE_CTE},
one_balance AS (SELECT on_date, account_rk, MAX(balance_out_rub) AS balance_out_rub FROM balances GROUP BY 1, 2),
opening AS ({opening}),
closing AS ({closing}),
turns AS ({turns}),
keys AS (SELECT from_date, ledger_account, chapter, characteristic FROM opening
         UNION SELECT from_date, ledger_account, chapter, characteristic FROM closing
         UNION SELECT from_date, ledger_account, chapter, characteristic FROM turns)
SELECT k.from_date, LAST_DAY(k.from_date) AS to_date, k.chapter, k.ledger_account, k.characteristic,
       o.balance_in_rub, o.balance_in_val, o.balance_in_total,
       t.turn_deb_rub, t.turn_deb_val, t.turn_deb_total, t.turn_cre_rub, t.turn_cre_val, t.turn_cre_total,
       c.balance_out_rub, c.balance_out_val, c.balance_out_total
FROM keys k
LEFT JOIN opening o ON o.from_date = k.from_date AND o.ledger_account IS NOT DISTINCT FROM k.ledger_account
     AND o.chapter IS NOT DISTINCT FROM k.chapter AND o.characteristic IS NOT DISTINCT FROM k.characteristic
LEFT JOIN closing c ON c.from_date = k.from_date AND c.ledger_account IS NOT DISTINCT FROM k.ledger_account
     AND c.chapter IS NOT DISTINCT FROM k.chapter AND c.characteristic IS NOT DISTINCT FROM k.characteristic
LEFT JOIN turns t ON t.from_date = k.from_date AND t.ledger_account IS NOT DISTINCT FROM k.ledger_account
     AND t.chapter IS NOT DISTINCT FROM k.chapter AND t.characteristic IS NOT DISTINCT FROM k.characteristic"""


FORM_101_STRICT_SQL = _form_101_strict_sql(["2018-01-01"])

FORM_101_ALL_MONTHS_SQL = "\nUNION ALL\n".join(
    f"SELECT * FROM ({_form_101_sql(f, t, o)})" for f, t, o in (
        ("2018-01-01", "2018-01-31", "2017-12-31"), ("2018-02-01", "2018-02-28", "2018-01-31"),
        ("2018-03-01", "2018-03-31", "2018-02-28"), ("2018-04-01", "2018-04-30", "2018-03-31"),
        ("2018-05-01", "2018-05-31", "2018-04-30"), ("2018-06-01", "2018-06-30", "2018-05-31")))

FORM_101_CONSISTENCY_CHECK_SQL = f"""WITH sheet AS ({_form_101_strict_sql(
    ['2018-01-01', '2018-02-01', '2018-03-01', '2018-04-01', '2018-05-01', '2018-06-01'])})
SELECT from_date, chapter, ledger_account, characteristic,
  (COALESCE(balance_in_rub, 0) + COALESCE(balance_in_val, 0) = COALESCE(balance_in_total, 0)
   AND COALESCE(turn_deb_rub, 0) + COALESCE(turn_deb_val, 0) = COALESCE(turn_deb_total, 0)
   AND COALESCE(turn_cre_rub, 0) + COALESCE(turn_cre_val, 0) = COALESCE(turn_cre_total, 0)
   AND COALESCE(balance_out_rub, 0) + COALESCE(balance_out_val, 0) = COALESCE(balance_out_total, 0)) AS split_ok,
  CAST(CASE WHEN characteristic = 'А' THEN COALESCE(balance_out_total, 0)
              - (COALESCE(balance_in_total, 0) + COALESCE(turn_deb_total, 0) - COALESCE(turn_cre_total, 0))
            WHEN characteristic = 'П' THEN COALESCE(balance_out_total, 0)
              - (COALESCE(balance_in_total, 0) - COALESCE(turn_deb_total, 0) + COALESCE(turn_cre_total, 0))
       END AS DECIMAL(26,8)) AS drift
FROM sheet"""

__all__ = ["account_turnover", "account_turnover_strict", "opening_balance_snapshot", "account_balance_range",
           "account_balance_day", "form_101_report", "nightly_close", "form_101_all_months", "form_101_strict",
           "form_101_consistency_check", "ledger_opening_balances", "ledger_period_turnovers",
           "ledger_closing_balances", "BALANCE_COLUMNS", "TURNOVER_COLUMNS", "KEYS", "ACCOUNT_BALANCE",
           "day_range"]
