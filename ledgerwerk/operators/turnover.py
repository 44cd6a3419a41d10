"""Daily account turnover from double-entry postings.

Each posting names a credit and a debit account.  The two legs are unpivoted
in one scan and summed per (day, account) with a partial (map-side) hash
aggregate, so a hot correspondent account collapses to one row per day and
per partition before anything is shuffled.  The joins to accounts and rates
then run on account-day rows, not on postings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwerk.errors import fail_if_any
from ledgerwerk.functions.money import convert, money, valid_on
from ledgerwerk.operators.rates import RateCalendar
from ledgerwerk.schemas import MONEY

TURNOVER_COLUMNS = ["on_date", "account_rk", "credit_amount", "credit_amount_rub",
                    "debet_amount", "debet_amount_rub"]


def posting_legs(postings: DataFrame) -> DataFrame:
    """One row per leg: (on_date, account_rk, credit, debit, credit_n, debit_n)."""
    null_money = F.lit(None).cast(MONEY)
    legs = F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"),
                 F.col("credit_amount").cast(MONEY).alias("credit"),
                 null_money.alias("debit"), F.lit(1).alias("credit_n"), F.lit(0).alias("debit_n")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), null_money.alias("credit"),
                 F.col("debet_amount").cast(MONEY).alias("debit"),
                 F.lit(0).alias("credit_n"), F.lit(1).alias("debit_n")),
    )
    return postings.select(F.col("oper_date").alias("on_date"), F.inline(legs))


def daily_leg_sums(postings: DataFrame) -> DataFrame:
    """Native credit and debit sums and counts per (day, account), before any lookup."""
    return (posting_legs(postings)
            .groupBy("on_date", "account_rk")
            .agg(F.sum("credit").alias("credit_sum"), F.sum("credit_n").cast("long").alias("credit_postings"),
                 F.sum("debit").alias("debet_sum"), F.sum("debit_n").cast("long").alias("debet_postings")))


def _leg_totals(postings: DataFrame, day_filter=None) -> DataFrame:
    legs = posting_legs(postings if day_filter is None else postings.where(day_filter))
    return (legs.groupBy("on_date", "account_rk")
            .agg(money(F.sum("credit")).alias("credit_amount"),
                 money(F.sum("debit")).alias("debet_amount")))


def _with_rub(df: DataFrame, rates: RateCalendar) -> DataFrame:
    rated = rates.attach(df, "currency_rk", "on_date")
    return rated.select(
        "on_date", "account_rk",
        "credit_amount", money(convert(F.col("credit_amount"), F.col("rate"))).alias("credit_amount_rub"),
        "debet_amount", money(convert(F.col("debet_amount"), F.col("rate"))).alias("debet_amount_rub"),
        *[c for c in df.columns if c not in TURNOVER_COLUMNS and c != "currency_rk"])


#: A task stores a month of about so many accounts, which it sorts by day in some hundred megabytes.
ACCOUNTS_PER_TASK = 100_000


def month_tasks(month, accounts: int) -> tuple:
    """How many tasks store a table of so many `accounts` by day, and which of them takes a `month` (1 to 12) of account_rk."""
    shares = accounts // ACCOUNTS_PER_TASK + 1
    return 12 * shares, ((month - 1) * shares + F.pmod(F.xxhash64("account_rk"), F.lit(shares))).cast("int")


def meet_by_month(sums: DataFrame, versions: DataFrame, months=range(1, 13)) -> DataFrame:
    """`sums` joined to `versions` on account_rk, each month in few tasks, for a table that is stored by day.

    Versions are sent to each of the `months` of the year that `sums` has.  They are far fewer than the sums, which
    so are moved once instead of once to be joined and once to be stored.
    """
    given = [c for c in versions.columns if c != "account_rk"]
    sent = versions.select("account_rk", F.explode(F.array(*[F.lit(m) for m in months]).cast("array<int>")).alias("month"),
                           F.struct(*given).alias("version"))
    both = sums.withColumn("month", F.month("on_date")).unionByName(sent, allowMissingColumns=True)
    count, task = month_tasks(F.col("month"), versions.count())
    dealt = both.where("account_rk IS NOT NULL AND month IS NOT NULL").withColumn("task", task).repartitionById(count, F.col("task"))
    found = F.collect_list("version").over(Window.partitionBy("task", "account_rk"))
    return dealt.withColumn("found", found).where(F.col("on_date").isNotNull()).select(
        *sums.columns, F.explode("found").alias("version")).select(*sums.columns, "version.*")


def account_turnover(postings: DataFrame, accounts: DataFrame, rates: RateCalendar,
                     day_filter=None, months: list[int] | None = None) -> DataFrame:
    """Turnover per posting day and account version, as the daily mart defines it.

    Every version of an account joins (validity is ignored), so an account with
    k versions yields k rows per day; legs on unknown accounts vanish; a row is
    kept when the first non-null of the credit and debit sums is positive.

    With `months`, those of the year that have postings, the rows come dealt to tasks for a table that is stored by day.
    """
    sums = _leg_totals(postings, day_filter).where(F.coalesce("credit_amount", "debet_amount", F.lit(-1)) > 0)
    versions = accounts.select("account_rk", "currency_rk")
    joined = sums.join(versions, "account_rk") if months is None else meet_by_month(sums, versions, months)
    return _with_rub(joined, rates).select(*TURNOVER_COLUMNS)


def overlapping_versions(accounts: DataFrame) -> DataFrame:
    """Pairs of versions of one account whose validity intervals share a day."""
    a = accounts.select("account_rk", F.col("data_actual_date").alias("a_start"),
                        F.col("data_actual_end_date").alias("a_end"))
    b = accounts.select(F.col("account_rk").alias("b_rk"), F.col("data_actual_date").alias("b_start"),
                        F.col("data_actual_end_date").alias("b_end"))
    return (a.join(b, (F.col("account_rk") == F.col("b_rk")) & (F.col("a_start") < F.col("b_start"))
                   & (F.col("b_start") <= F.col("a_end")) & (F.col("b_start") <= F.col("b_end"))
                   & (F.col("a_start") <= F.col("a_end")))
            .select("account_rk", "a_start", "b_start"))


def account_turnover_strict(postings: DataFrame, accounts: DataFrame, rates: RateCalendar,
                            day_filter=None, keep_attributes: bool = False,
                            check: bool = True) -> DataFrame:
    """One row per (day, account) through the version valid on that day.

    Legs of accounts without a valid version vanish; a row is kept when either
    sum is non-null.  Fails when an account has two versions valid on one day.
    """
    if check:
        fail_if_any(overlapping_versions(accounts), "two versions of one account are valid on the same day")
    sums = _leg_totals(postings, day_filter)
    versions = accounts.select(F.col("account_rk").alias("_rk"), "data_actual_date", "data_actual_end_date",
                               "currency_rk", "currency_code", "account_number", "char_type")
    joined = sums.join(versions, (F.col("account_rk") == F.col("_rk"))
                       & valid_on(F.col("on_date"), F.col("data_actual_date"), F.col("data_actual_end_date")))
    kept = joined.where(F.col("credit_amount").isNotNull() | F.col("debet_amount").isNotNull())
    extra = ["currency_code", "account_number", "char_type"] if keep_attributes else []
    return _with_rub(kept.select("on_date", "account_rk", "credit_amount", "debet_amount", "currency_rk", *extra),
                     rates).select(*TURNOVER_COLUMNS, *extra)
