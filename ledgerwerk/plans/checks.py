"""Data-quality jobs over the detail layer, each with the SQL that states its result."""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.operators import quality as ops
from ledgerwerk.operators.loops import circular_transfers as transfer_loops
from ledgerwerk.operators.profile import declared_types
from ledgerwerk.operators.rates import DEFAULT_RATE, RateCalendar, as_of, rate_changes
from ledgerwerk.operators.report import account_ledger_map as ledger_map
from ledgerwerk.operators.turnover import daily_leg_sums as leg_sums, posting_legs
from ledgerwerk.operators.versions import attach_segment_value, segments
from ledgerwerk.functions.money import valid_on
from ledgerwerk.plans.marts import RATE_SQL
from ledgerwerk.schemas import DETAIL_TABLES, ETL_LOGS, RATE
from ledgerwerk.sources.tables import DetailLayer
from ledgerwerk.sources.warehouse import Warehouse

SEED = dt.date(2017, 12, 31)
SPAN_END = dt.date(2018, 6, 30)
VALID_DAY = dt.date(2018, 3, 31)
PERIOD = (dt.date(2018, 3, 1), dt.date(2018, 3, 31))


def check_account_side(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account versions whose side is not the Cyrillic asset or liability letter."""
    return ops.check_account_side(DetailLayer(spark, data_dir).accounts)


def orphan_posting_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting legs on accounts absent from the account table, per leg, account and day."""
    d = DetailLayer(spark, data_dir)
    return ops.orphan_posting_legs(d.postings, d.accounts)


def unmatched_seed_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seed-date source balances of unknown accounts (the opening snapshot drops them)."""
    d = DetailLayer(spark, data_dir)
    return ops.unmatched_seed_balances(d.balances, d.accounts, SEED)


def missing_prior_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that would stop the balance job, with the first day lacking a prior balance."""
    d = DetailLayer(spark, data_dir)
    return ops.missing_prior_balances(d.balances, d.accounts, SEED, SPAN_END)


def duplicate_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of repeated postings with their copies and separate deliveries."""
    return ops.duplicate_postings(DetailLayer(spark, data_dir).postings)


def unbalanced_postings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings breaking double-entry expectations, one row per finding."""
    d = DetailLayer(spark, data_dir)
    return ops.unbalanced_postings(d.postings, d.accounts)


def account_version_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted, overlapping or gapped account versions and changes between versions."""
    return ops.account_version_anomalies(DetailLayer(spark, data_dir).accounts)


def ledger_version_fanout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ledgers with several chart versions and how many account rows they multiply."""
    d = DetailLayer(spark, data_dir)
    return ops.ledger_version_fanout(d.ledger, d.accounts)


def declared_types_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every column of the detail tables and the audit log, with its range and the cells that break its declaration."""
    d = DetailLayer(spark, data_dir)
    return reduce(DataFrame.unionByName, [declared_types(d.table(s.name), s) for s in (*DETAIL_TABLES, ETL_LOGS)])


def account_currency_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Account versions whose currency fields disagree."""
    d = DetailLayer(spark, data_dir)
    return ops.account_currency_mismatch(d.accounts, d.currencies)


def rate_interval_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days on which rate intervals leave a gap, overlap or give only a null rate."""
    return ops.rate_interval_anomalies(DetailLayer(spark, data_dir).rates, SEED, SPAN_END)


def balance_snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Month-end source balances that appeared, disappeared or changed from January to February."""
    return ops.balance_snapshot_diff(DetailLayer(spark, data_dir).balances, dt.date(2018, 1, 31),
                                     dt.date(2018, 2, 28))


def accounts_valid_on(spark: SparkSession, data_dir: str, day: dt.date = VALID_DAY) -> DataFrame:
    """Account versions in force on `day`, inclusive at both ends."""
    a = DetailLayer(spark, data_dir).accounts
    return a.where(valid_on(F.lit(day), F.col("data_actual_date"), F.col("data_actual_end_date"))
                   & F.col("data_actual_end_date").isNotNull())


def account_ledger_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each account version classified by ledger, chapter, side and rouble flag."""
    d = DetailLayer(spark, data_dir)
    return ledger_map(d.accounts, d.ledger)


def postings_in_period(spark: SparkSession, data_dir: str, period=PERIOD) -> DataFrame:
    """All postings of an inclusive date range; the filter reaches the Parquet scan."""
    p = DetailLayer(spark, data_dir).postings
    return p.where(F.col("oper_date").between(F.lit(period[0]), F.lit(period[1])))


def daily_leg_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Native credit and debit sums and counts per account and day, before any lookup."""
    return leg_sums(DetailLayer(spark, data_dir).postings).withColumnRenamed("on_date", "oper_date")


def daily_rate_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rate of every account currency on every day 2017-12-31..2018-06-30 (1 by default)."""
    d = DetailLayer(spark, data_dir)
    days = (d.accounts.select("currency_rk").distinct()
            .select("currency_rk", F.explode(F.sequence(F.lit(SEED), F.lit(SPAN_END))).alias("on_date")))
    return RateCalendar(d.rates).attach(days, "currency_rk", "on_date", with_source="source") \
        .select("currency_rk", "on_date", "rate", "source")


def rated_postings(d: DetailLayer) -> DataFrame:
    """Every posting with `credit` and `debet`: currency, rate and ledger of each leg's account on that day.

    They are looked up once for each account and day.  Postings meet them by account and day as well, which
    spreads a busy account over its days.  A value on which valid versions of an account differ is null.
    """
    numbered = d.accounts.withColumn("ledger", F.substring("account_number", 1, 5))
    days = posting_legs(d.postings).select("account_rk", "on_date").distinct()
    for value in ("currency_rk", "ledger"):
        days = attach_segment_value(days, "account_rk", "on_date", segments(numbered, value), value, value)
    days = RateCalendar(d.rates).attach(days, "currency_rk", "on_date").select(
        F.col("account_rk").alias("_rk"), F.col("on_date").alias("_day"), F.struct("currency_rk", "rate", "ledger").alias("_leg"))
    p = d.postings.select("oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount")
    for leg in ("credit", "debet"):
        same = (F.col(f"{leg}_account_rk") == F.col("_rk")) & (F.col("oper_date") == F.col("_day"))
        p = p.join(days, same, "left").withColumnRenamed("_leg", leg).drop("_rk", "_day")
    return p


def _rub(leg: str) -> Column:
    product = F.round(F.col(f"{leg}_amount").cast("decimal(23,8)") * F.col(leg)["rate"], 8)
    return F.when(F.col(leg)["currency_rk"].isNotNull(), product).cast("decimal(38,8)").alias(f"{leg}_amount_rub")


def posting_rub_amounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each posting with both legs in roubles at the day's rate of each leg's account currency."""
    p = rated_postings(DetailLayer(spark, data_dir)).select(
        "oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount", _rub("credit"), _rub("debet"))
    exact = (F.col("debet_amount_rub").cast("decimal(37,8)") - F.col("credit_amount_rub").cast("decimal(37,8)"))
    return p.withColumn("imbalance_rub", exact.cast("decimal(38,8)"))


def rate_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting leg with the rouble rate of its account's currency, found from the days on which rates change."""
    d = DetailLayer(spark, data_dir)
    legs = attach_segment_value(posting_legs(d.postings), "account_rk", "on_date", segments(d.accounts, "currency_rk"), "currency_rk",
                                "currency_rk")
    changes = rate_changes(d.rates).withColumnRenamed("day", "on_date")
    return as_of(legs, changes, "currency_rk", "on_date", "rate").withColumn("rate", F.coalesce("rate", F.lit(DEFAULT_RATE).cast(RATE)))


def circular_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts round which money went within seven days, by the rouble value of each posting's debit leg."""
    Warehouse.for_data(spark, data_dir)
    return transfer_loops(posting_rub_amounts(spark, data_dir).select(
        F.col("debet_account_rk").alias("source"), F.col("credit_account_rk").alias("target"), F.col("oper_date").alias("day"),
        F.col("debet_amount_rub").alias("value")))


def ledger_correspondence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly rouble turnover between every pair of debited and credited ledger accounts.

    A leg whose account has no valid version, or versions of several ledgers, counts under a null ledger.
    """
    p = rated_postings(DetailLayer(spark, data_dir)).select(
        "oper_date", F.col("debet.ledger").alias("debet_ledger"), F.col("credit.ledger").alias("credit_ledger"),
        _rub("debet"), _rub("credit"))
    return p.groupBy(F.trunc("oper_date", "month").alias("month"), "debet_ledger", "credit_ledger").agg(
        F.count(F.lit(1)).alias("postings"),
        *[F.sum(F.col(c).cast("decimal(28,8)")).alias(c) for c in ("debet_amount_rub", "credit_amount_rub")])


def ledger_chart_on(spark: SparkSession, data_dir: str, day: dt.date = VALID_DAY) -> DataFrame:
    """The versions of the chart of ledger accounts that are in force on a day."""
    chart = DetailLayer(spark, data_dir).ledger
    return chart.where((F.col("start_date") <= F.lit(day))
                       & (F.col("end_date").isNull() | (F.col("end_date") >= F.lit(day))))


# -- reference SQL ---------------------------------------------------------------
LEDGER_CHART_ON_SQL = """SELECT * FROM md_ledger_account_s
WHERE start_date <= DATE '2018-03-31' AND (end_date IS NULL OR end_date >= DATE '2018-03-31')"""


CHECK_ACCOUNT_SIDE_SQL = """SELECT * FROM md_account_d WHERE char_type IS NULL OR char_type NOT IN ('А', 'П')"""

ORPHAN_POSTING_LEGS_SQL = """WITH legs AS (
  SELECT 'credit' AS leg, credit_account_rk AS account_rk, oper_date, credit_amount AS amount FROM ft_posting_f
  UNION ALL SELECT 'debit', debet_account_rk, oper_date, debet_amount FROM ft_posting_f)
SELECT leg, account_rk, oper_date, count(*) AS postings, CAST(sum(amount) AS DECIMAL(33,8)) AS amount
FROM legs WHERE account_rk NOT IN (SELECT account_rk FROM md_account_d) GROUP BY 1, 2, 3"""

UNMATCHED_SEED_BALANCES_SQL = """SELECT on_date, account_rk, currency_rk, balance_out FROM ft_balance_f
WHERE on_date = DATE '2017-12-31' AND account_rk NOT IN (SELECT account_rk FROM md_account_d)"""

MISSING_PRIOR_BALANCES_SQL = """WITH RECURSIVE days AS (
  SELECT a.account_rk, CAST(d AS DATE) AS on_date
  FROM md_account_d a, generate_series(DATE '2018-01-01', DATE '2018-06-30', INTERVAL 1 DAY) g(d)
  WHERE CAST(d AS DATE) BETWEEN a.data_actual_date AND a.data_actual_end_date),
valid AS (SELECT DISTINCT account_rk, on_date FROM days),
has(account_rk, on_date) AS (
  SELECT DISTINCT b.account_rk, b.on_date FROM ft_balance_f b
  WHERE b.on_date = DATE '2017-12-31' AND b.balance_out IS NOT NULL
    AND b.account_rk IN (SELECT account_rk FROM md_account_d)
  UNION
  SELECT v.account_rk, v.on_date FROM has h JOIN valid v
    ON v.account_rk = h.account_rk AND v.on_date = CAST(h.on_date + 1 AS DATE))
SELECT v.account_rk, min(v.on_date) AS on_date FROM valid v
WHERE NOT EXISTS (SELECT 1 FROM has h WHERE h.account_rk = v.account_rk AND h.on_date = CAST(v.on_date - 1 AS DATE))
GROUP BY v.account_rk"""

DUPLICATE_POSTINGS_SQL = """SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
  count(*) AS copies, count(DISTINCT loaded_at) AS deliveries
FROM ft_posting_f GROUP BY 1, 2, 3, 4, 5 HAVING count(*) >= 2"""

UNBALANCED_POSTINGS_SQL = """WITH p AS (SELECT * FROM ft_posting_f),
cur AS (
  SELECT p.*, (SELECT CASE WHEN count(DISTINCT a.currency_rk) = 1 THEN max(a.currency_rk) END FROM md_account_d a
               WHERE a.account_rk = p.credit_account_rk
                 AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date) AS ccur,
         (SELECT CASE WHEN count(DISTINCT a.currency_rk) = 1 THEN max(a.currency_rk) END FROM md_account_d a
               WHERE a.account_rk = p.debet_account_rk
                 AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date) AS dcur
  FROM p)
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, loaded_at, 'null_amount' AS finding
FROM p WHERE credit_amount IS NULL OR debet_amount IS NULL
UNION ALL SELECT *, 'non_positive' FROM p WHERE credit_amount <= 0 OR debet_amount <= 0
UNION ALL SELECT *, 'same_account' FROM p WHERE credit_account_rk = debet_account_rk
UNION ALL SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, loaded_at,
  'amount_mismatch' FROM cur
WHERE credit_amount IS NOT NULL AND debet_amount IS NOT NULL AND credit_amount <> debet_amount AND ccur = dcur"""

ACCOUNT_VERSION_ANOMALIES_SQL = """WITH v AS (
  SELECT *, lag(data_actual_end_date) OVER w AS pe, lag(char_type) OVER w AS pc, lag(currency_rk) OVER w AS pr,
         lag(account_number) OVER w AS pn, row_number() OVER w AS rn
  FROM md_account_d WINDOW w AS (PARTITION BY account_rk ORDER BY data_actual_date))
SELECT account_rk, data_actual_date, 'inverted' AS kind FROM v WHERE data_actual_end_date < data_actual_date
UNION ALL SELECT account_rk, data_actual_date, 'overlap' FROM v WHERE rn > 1 AND data_actual_date <= pe
UNION ALL SELECT account_rk, data_actual_date, 'gap' FROM v WHERE rn > 1 AND data_actual_date > pe + 1
UNION ALL SELECT account_rk, data_actual_date, 'side_change' FROM v WHERE rn > 1 AND char_type IS DISTINCT FROM pc
UNION ALL SELECT account_rk, data_actual_date, 'currency_change' FROM v
  WHERE rn > 1 AND currency_rk IS DISTINCT FROM pr
UNION ALL SELECT account_rk, data_actual_date, 'number_change' FROM v
  WHERE rn > 1 AND account_number IS DISTINCT FROM pn"""

LEDGER_VERSION_FANOUT_SQL = """SELECT l.ledger_account, count(*) AS versions,
  list_sort(list_distinct(list(l.chapter) FILTER (WHERE l.chapter IS NOT NULL))) AS chapters,
  (SELECT count(*) FROM md_account_d a WHERE substring(a.account_number, 1, 5) = lpad(CAST(l.ledger_account AS VARCHAR), 5, '0'))
    AS accounts
FROM md_ledger_account_s l GROUP BY l.ledger_account HAVING count(*) >= 2"""

ACCOUNT_CURRENCY_MISMATCH_SQL = """SELECT a.account_rk, a.data_actual_date, 'number' AS kind, a.currency_rk, a.currency_code
FROM md_account_d a WHERE substring(a.account_number, 6, 3) IS DISTINCT FROM a.currency_code
UNION ALL
SELECT a.account_rk, a.data_actual_date, 'unknown_currency', a.currency_rk, a.currency_code FROM md_account_d a
WHERE NOT EXISTS (SELECT 1 FROM md_currency_d c WHERE c.currency_rk = a.currency_rk)
UNION ALL
SELECT a.account_rk, a.data_actual_date, 'code', a.currency_rk, a.currency_code FROM md_account_d a
WHERE EXISTS (SELECT 1 FROM md_currency_d c WHERE c.currency_rk = a.currency_rk)
  AND NOT EXISTS (SELECT 1 FROM md_currency_d c WHERE c.currency_rk = a.currency_rk
    AND c.data_actual_date <= a.data_actual_date
    AND (c.data_actual_end_date IS NULL OR a.data_actual_date <= c.data_actual_end_date)
    AND c.currency_code = a.currency_code)"""

RATE_INTERVAL_ANOMALIES_SQL = """WITH days AS (
  SELECT c.currency_rk, CAST(d AS DATE) AS on_date
  FROM (SELECT DISTINCT currency_rk FROM md_exchange_rate_d) c,
       generate_series(DATE '2017-12-31', DATE '2018-06-30', INTERVAL 1 DAY) g(d)),
cov AS (
  SELECT d.currency_rk, d.on_date, count(r.currency_rk) AS covering,
         coalesce(bool_or(r.currency_rk IS NOT NULL AND r.reduced_cource IS NULL), false) AS has_null
  FROM days d LEFT JOIN md_exchange_rate_d r ON r.currency_rk = d.currency_rk
    AND r.data_actual_date <= d.on_date AND (r.data_actual_end_date IS NULL OR d.on_date <= r.data_actual_end_date)
  GROUP BY 1, 2)
SELECT currency_rk, on_date, 'gap' AS kind, covering FROM cov WHERE covering = 0
UNION ALL SELECT currency_rk, on_date, 'overlap', covering FROM cov WHERE covering >= 2
UNION ALL SELECT currency_rk, on_date, 'null_rate', covering FROM cov WHERE has_null"""

BALANCE_SNAPSHOT_DIFF_SQL = """WITH o AS (SELECT * FROM ft_balance_f WHERE on_date = DATE '2018-01-31'),
n AS (SELECT * FROM ft_balance_f WHERE on_date = DATE '2018-02-28')
SELECT coalesce(o.account_rk, n.account_rk) AS account_rk,
  CASE WHEN o.account_rk IS NULL THEN 'added' WHEN n.account_rk IS NULL THEN 'removed' ELSE 'changed' END AS status,
  o.balance_out AS old_balance, n.balance_out AS new_balance
FROM o FULL JOIN n ON o.account_rk = n.account_rk
WHERE o.account_rk IS NULL OR n.account_rk IS NULL OR o.balance_out IS DISTINCT FROM n.balance_out
   OR o.currency_rk IS DISTINCT FROM n.currency_rk"""

ACCOUNTS_VALID_ON_SQL = """SELECT * FROM md_account_d
WHERE data_actual_date <= DATE '2018-03-31' AND DATE '2018-03-31' <= data_actual_end_date"""

ACCOUNT_LEDGER_MAP_SQL = """SELECT a.account_rk, a.data_actual_date, substring(a.account_number, 1, 5) AS ledger_account,
  l.chapter, a.char_type AS characteristic, a.currency_code IN ('810', '643') AS is_rub
FROM md_account_d a LEFT JOIN md_ledger_account_s l
  ON CAST(substring(a.account_number, 1, 5) AS INTEGER) = l.ledger_account"""

POSTINGS_IN_PERIOD_SQL = """SELECT * FROM ft_posting_f WHERE oper_date BETWEEN DATE '2018-03-01' AND DATE '2018-03-31'"""

DAILY_LEG_SUMS_SQL = """WITH legs AS (
  SELECT oper_date, credit_account_rk AS account_rk, credit_amount AS c, NULL AS d, 1 AS cn, 0 AS dn FROM ft_posting_f
  UNION ALL SELECT oper_date, debet_account_rk, NULL, debet_amount, 0, 1 FROM ft_posting_f)
SELECT oper_date, account_rk, CAST(sum(c) AS DECIMAL(33,8)) AS credit_sum, CAST(sum(cn) AS BIGINT) AS credit_postings,
  CAST(sum(d) AS DECIMAL(33,8)) AS debet_sum, CAST(sum(dn) AS BIGINT) AS debet_postings
FROM legs GROUP BY 1, 2"""

DAILY_RATE_CALENDAR_SQL = """WITH days AS (
  SELECT c.currency_rk, CAST(d AS DATE) AS on_date
  FROM (SELECT DISTINCT currency_rk FROM md_account_d) c,
       generate_series(DATE '2017-12-31', DATE '2018-06-30', INTERVAL 1 DAY) g(d)),
r AS (SELECT d.*, (SELECT arg_max(x.reduced_cource, x.data_actual_date) FROM md_exchange_rate_d x
      WHERE x.currency_rk = d.currency_rk AND x.reduced_cource IS NOT NULL AND x.data_actual_date <= d.on_date
        AND (x.data_actual_end_date IS NULL OR d.on_date <= x.data_actual_end_date)) AS rate FROM days d)
SELECT currency_rk, on_date, CAST(coalesce(rate, 1) AS DECIMAL(14,8)) AS rate,
  CASE WHEN rate IS NULL THEN 'default' ELSE 'table' END AS source FROM r"""

POSTING_RUB_AMOUNTS_SQL = f"""WITH cur AS (
  SELECT p.*, (SELECT CASE WHEN count(DISTINCT a.currency_rk) = 1 THEN max(a.currency_rk) END FROM md_account_d a
               WHERE a.account_rk = p.credit_account_rk
                 AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date) AS ccur,
         (SELECT CASE WHEN count(DISTINCT a.currency_rk) = 1 THEN max(a.currency_rk) END FROM md_account_d a
               WHERE a.account_rk = p.debet_account_rk
                 AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date) AS dcur
  FROM ft_posting_f p),
rub AS (
  SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
    CASE WHEN ccur IS NOT NULL THEN ROUND(credit_amount * {RATE_SQL.format(cur='ccur', day='oper_date')}, 8) END
      AS credit_amount_rub,
    CASE WHEN dcur IS NOT NULL THEN ROUND(debet_amount * {RATE_SQL.format(cur='dcur', day='oper_date')}, 8) END
      AS debet_amount_rub
  FROM cur)
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount,
  CAST(credit_amount_rub AS DECIMAL(38,8)) AS credit_amount_rub, CAST(debet_amount_rub AS DECIMAL(38,8))
    AS debet_amount_rub, CAST(debet_amount_rub - credit_amount_rub AS DECIMAL(38,8)) AS imbalance_rub FROM rub"""

LEDGER_CORRESPONDENCE_SQL = f"""SELECT CAST(date_trunc('month', oper_date) AS DATE) AS month, debet_ledger, credit_ledger,
  count(*) AS postings, CAST(sum(debet_amount_rub) AS DECIMAL(38,8)) AS debet_amount_rub,
  CAST(sum(credit_amount_rub) AS DECIMAL(38,8)) AS credit_amount_rub
FROM (SELECT r.*,
  (SELECT CASE WHEN count(DISTINCT substr(a.account_number, 1, 5)) = 1 THEN max(substr(a.account_number, 1, 5)) END
    FROM md_account_d a WHERE a.account_rk = r.debet_account_rk
     AND r.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date) AS debet_ledger,
  (SELECT CASE WHEN count(DISTINCT substr(a.account_number, 1, 5)) = 1 THEN max(substr(a.account_number, 1, 5)) END
    FROM md_account_d a WHERE a.account_rk = r.credit_account_rk
     AND r.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date) AS credit_ledger
  FROM ({POSTING_RUB_AMOUNTS_SQL}) r) GROUP BY 1, 2, 3"""

CIRCULAR_TRANSFERS_SQL = f"""WITH m AS (
  SELECT debet_account_rk AS f, credit_account_rk AS t, oper_date AS d, CAST(debet_amount_rub AS DECIMAL(30, 8)) AS v
  FROM ({POSTING_RUB_AMOUNTS_SQL}) WHERE debet_amount_rub > 0 AND debet_account_rk <> credit_account_rk)
SELECT a.f AS first_account_rk, b.f AS second_account_rk, c.f AS third_account_rk, count(*) AS loops,
  min(a.d) AS first_date, max(c.d) AS last_date
FROM m a JOIN m b ON b.f = a.t AND b.d BETWEEN a.d AND a.d + 7 AND b.v * 10 BETWEEN a.v * 9 AND a.v * 11
JOIN m c ON c.f = b.t AND c.t = a.f AND c.d BETWEEN b.d AND a.d + 7 AND c.v * 10 BETWEEN a.v * 9 AND a.v * 11
GROUP BY 1, 2, 3"""
