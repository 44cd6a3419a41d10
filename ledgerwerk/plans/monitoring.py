"""Monitoring jobs: activity, dormancy, exposure, balance-sheet curve, lateness, rankings, sketches."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from ledgerwerk.operators import analytics as ops
from ledgerwerk.operators.turnover import account_turnover_strict
from ledgerwerk.plans.builder import SEED, SPAN_END, MartBuilder
from ledgerwerk.plans.marts import BALANCE_CTE, RATE_SQL, SNAPSHOT_CTE, STRICT_TURNOVER_CTE, TURNOVER_CTE
from ledgerwerk.sources.tables import DetailLayer

MONTH_ENDS = [dt.date(2018, 1, 31), dt.date(2018, 2, 28), dt.date(2018, 3, 31), dt.date(2018, 4, 30),
              dt.date(2018, 5, 31), dt.date(2018, 6, 30)]
DORMANT_MONTH = (dt.date(2018, 3, 1), dt.date(2018, 3, 31))


def account_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per known account: first and last active day, active days and postings per side."""
    d = DetailLayer(spark, data_dir)
    return ops.account_activity_summary(d.postings, d.accounts)


def dormant_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts open all of March 2018 without a posting, with their last earlier activity."""
    d = DetailLayer(spark, data_dir)
    return ops.dormant_accounts(d.postings, d.accounts, *DORMANT_MONTH)


def _balances(spark: SparkSession, data_dir: str) -> MartBuilder:
    b = MartBuilder(spark, data_dir)
    b.ensure_history(SPAN_END)
    return b


def currency_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end balances per currency and side, native and in roubles."""
    b = _balances(spark, data_dir)
    return ops.currency_exposure(b.balances(), b.detail.accounts, MONTH_ENDS)


def fx_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """What foreign-currency accounts are worth at each month-end rate, against their carried rouble balance."""
    b = _balances(spark, data_dir)
    return ops.fx_revaluation(b.balances(), b.detail.accounts, b.rates, MONTH_ENDS)


def daily_balance_sheet_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily asset and liability rouble totals over all accounts."""
    b = _balances(spark, data_dir)
    return ops.daily_balance_sheet_totals(b.balances(), b.detail.accounts, SEED + dt.timedelta(days=1), SPAN_END)


def balance_source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Computed daily balances against the balances the source system reported."""
    b = _balances(spark, data_dir)
    return ops.balance_source_reconciliation(b.detail.balances, b.balances(), SEED + dt.timedelta(days=1),
                                             SPAN_END)


def late_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per posting day: postings landed late, how late, and the first late landing."""
    return ops.late_postings(DetailLayer(spark, data_dir).postings)


def top_accounts_by_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten accounts with the largest rouble turnover in each month."""
    b = MartBuilder(spark, data_dir)
    return ops.top_accounts_by_turnover(account_turnover_strict(b.detail.postings, b.detail.accounts, b.rates))


def approx_active_accounts_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct active accounts per posting day (HyperLogLog++, 1% error)."""
    return ops.approx_active_accounts_per_day(DetailLayer(spark, data_dir).postings)


def approx_posting_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of credit amounts per month and account currency."""
    d = DetailLayer(spark, data_dir)
    return ops.approx_posting_amount_quantiles(d.postings, d.accounts)


def approx_counterparty_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct counterparties per account over the whole span."""
    return ops.approx_counterparty_reach(DetailLayer(spark, data_dir).postings)


ACCOUNT_ACTIVITY_SUMMARY_SQL = """WITH legs AS (
  SELECT credit_account_rk AS account_rk, oper_date, 1 AS cn, 0 AS dn FROM ft_posting_f
  UNION ALL SELECT debet_account_rk, oper_date, 0, 1 FROM ft_posting_f),
agg AS (SELECT account_rk, min(oper_date) AS f, max(oper_date) AS l, count(DISTINCT oper_date) AS days,
               sum(cn) AS c, sum(dn) AS d FROM legs GROUP BY 1)
SELECT a.account_rk, agg.f AS first_oper_date, agg.l AS last_oper_date, CAST(coalesce(agg.days, 0) AS BIGINT),
  CAST(coalesce(agg.c, 0) AS BIGINT), CAST(coalesce(agg.d, 0) AS BIGINT)
FROM (SELECT DISTINCT account_rk FROM md_account_d) a LEFT JOIN agg USING (account_rk)"""

DORMANT_ACCOUNTS_SQL = """WITH days AS (SELECT CAST(d AS DATE) AS day
  FROM generate_series(DATE '2018-03-01', DATE '2018-03-31', INTERVAL 1 DAY) g(d)),
covered AS (SELECT a.account_rk FROM md_account_d a JOIN days ON day BETWEEN a.data_actual_date AND a.data_actual_end_date
  GROUP BY a.account_rk HAVING count(DISTINCT day) = 31),
legs AS (SELECT credit_account_rk AS account_rk, oper_date FROM ft_posting_f
  UNION ALL SELECT debet_account_rk, oper_date FROM ft_posting_f)
SELECT c.account_rk,
  (SELECT substring(arg_max(a.account_number, a.data_actual_date), 1, 5) FROM md_account_d a
   WHERE a.account_rk = c.account_rk AND DATE '2018-03-31' BETWEEN a.data_actual_date AND a.data_actual_end_date)
   AS ledger_account,
  (SELECT max(oper_date) FROM legs l WHERE l.account_rk = c.account_rk AND l.oper_date < DATE '2018-03-01')
   AS last_active_before
FROM covered c
WHERE NOT EXISTS (SELECT 1 FROM legs l WHERE l.account_rk = c.account_rk
                  AND l.oper_date BETWEEN DATE '2018-03-01' AND DATE '2018-03-31')"""

_BAL = f"WITH RECURSIVE {TURNOVER_CTE}, {SNAPSHOT_CTE}, {BALANCE_CTE}"

CURRENCY_EXPOSURE_SQL = f"""{_BAL}
SELECT b.on_date, a.currency_code, a.char_type, count(*) AS accounts,
  CAST(sum(b.balance_out) AS DECIMAL(33,8)) AS balance_native, CAST(sum(b.balance_out_rub) AS DECIMAL(33,8))
    AS balance_rub
FROM bal b JOIN md_account_d a ON a.account_rk = b.account_rk
  AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
WHERE b.on_date IN (DATE '2018-01-31', DATE '2018-02-28', DATE '2018-03-31', DATE '2018-04-30', DATE '2018-05-31',
                    DATE '2018-06-30')
GROUP BY 1, 2, 3"""

FX_REVALUATION_SQL = f"""{_BAL}
SELECT on_date, account_rk, currency_code, balance_out, balance_out_rub AS carried_rub, revalued_rub,
  CAST(revalued_rub - balance_out_rub AS DECIMAL(24,8)) AS difference
FROM (SELECT b.*, a.currency_code, CAST(ROUND(b.balance_out * {RATE_SQL.format(cur='a.currency_rk', day='b.on_date')}, 2)
        AS DECIMAL(23,8)) AS revalued_rub
      FROM bal b JOIN md_account_d a ON a.account_rk = b.account_rk
        AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
      WHERE a.currency_code NOT IN ('810', '643') AND b.on_date IN (DATE '2018-01-31', DATE '2018-02-28',
        DATE '2018-03-31', DATE '2018-04-30', DATE '2018-05-31', DATE '2018-06-30'))"""

DAILY_BALANCE_SHEET_TOTALS_SQL = f"""{_BAL}
SELECT b.on_date, a.char_type, count(*) AS accounts, CAST(sum(b.balance_out_rub) AS DECIMAL(33,8)) AS total_rub,
  count(*) FILTER (WHERE b.balance_out_rub < 0) AS negative_accounts
FROM bal b JOIN md_account_d a ON a.account_rk = b.account_rk
  AND b.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
WHERE b.on_date > DATE '2017-12-31' GROUP BY 1, 2"""

BALANCE_SOURCE_RECONCILIATION_SQL = f"""{_BAL}
SELECT s.on_date, s.account_rk, s.balance_out AS source_balance, b.balance_out AS computed_balance,
  CAST(s.balance_out - b.balance_out AS DECIMAL(24,8)) AS difference,
  CASE WHEN s.balance_out IS NULL THEN 'missing_source' WHEN b.balance_out IS NULL THEN 'missing_computed'
       WHEN s.balance_out = b.balance_out THEN 'match' ELSE 'mismatch' END AS status
FROM ft_balance_f s LEFT JOIN bal b ON b.account_rk = s.account_rk AND b.on_date = s.on_date
  AND b.on_date > DATE '2017-12-31'
WHERE s.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-06-30'"""

LATE_POSTINGS_SQL = """SELECT oper_date, count(*) AS late_rows, CAST(max(CAST(loaded_at AS DATE) - oper_date) AS INTEGER)
  AS max_lag_days, min(loaded_at) AS first_late_load
FROM ft_posting_f WHERE CAST(loaded_at AS DATE) - oper_date > 1 GROUP BY oper_date"""

TOP_ACCOUNTS_BY_TURNOVER_SQL = f"""WITH {TURNOVER_CTE}, {STRICT_TURNOVER_CTE},
m AS (SELECT CAST(date_trunc('month', on_date) AS DATE) AS month, account_rk,
        CAST(sum(coalesce(credit_amount_rub, 0) + coalesce(debet_amount_rub, 0)) AS DECIMAL(38,8)) AS turnover_rub
      FROM strict_turnover GROUP BY 1, 2),
r AS (SELECT *, row_number() OVER (PARTITION BY month ORDER BY turnover_rub DESC, account_rk) AS rank FROM m)
SELECT month, CAST(rank AS INTEGER) AS rank, account_rk, turnover_rub FROM r WHERE rank <= 10"""
