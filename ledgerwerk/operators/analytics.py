"""Monitoring and analysis over postings and the computed marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwerk.functions.money import convert, is_rub, money, valid_on
from ledgerwerk.operators.rates import RateCalendar
from ledgerwerk.operators.turnover import daily_leg_sums, posting_legs
from ledgerwerk.operators.versions import attach_segment_value, segments
from ledgerwerk.schemas import SUM_MONEY


def account_activity_summary(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Per known account: first and last active day, active days, postings per side."""
    per_day = daily_leg_sums(postings)
    per_account = per_day.groupBy("account_rk").agg(
        F.min("on_date").alias("first_oper_date"), F.max("on_date").alias("last_oper_date"),
        F.count(F.lit(1)).alias("active_days"), F.sum("credit_postings").alias("credit_postings"),
        F.sum("debet_postings").alias("debet_postings"))
    known = accounts.select("account_rk").distinct()
    return known.join(per_account, "account_rk", "left").select(
        "account_rk", "first_oper_date", "last_oper_date",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("active_days", "credit_postings",
                                                                 "debet_postings")])


def dormant_accounts(postings: DataFrame, accounts: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Accounts valid on every day of first..last that took no posting in it."""
    days = (last - first).days + 1
    lo = F.greatest(F.col("data_actual_date"), F.lit(first))
    hi = F.least(F.col("data_actual_end_date"), F.lit(last))
    covered = (accounts.where(lo <= hi).select("account_rk", F.explode(F.sequence(lo, hi)).alias("d"))
               .groupBy("account_rk").agg(F.count_distinct("d").alias("_days"))
               .where(F.col("_days") == days).select("account_rk"))
    legs = posting_legs(postings.where(F.col("oper_date") < F.lit(last + dt.timedelta(days=1))))
    active_in = legs.where(F.col("on_date") >= F.lit(first)).select("account_rk").distinct()
    before = (legs.where(F.col("on_date") < F.lit(first)).groupBy("account_rk")
              .agg(F.max("on_date").alias("last_active_before")))
    at_end = (accounts.where(valid_on(F.lit(last), F.col("data_actual_date"), F.col("data_actual_end_date")))
              .groupBy("account_rk")
              .agg(F.substring(F.max_by("account_number", "data_actual_date"), 1, 5).alias("ledger_account")))
    return (covered.join(active_in, "account_rk", "left_anti").join(at_end, "account_rk", "left")
            .join(before, "account_rk", "left").select("account_rk", "ledger_account", "last_active_before"))


def _with_valid_version(balances: DataFrame, accounts: DataFrame, cols: list[str]) -> DataFrame:
    acc = accounts.select(F.col("account_rk").alias("_rk"), "data_actual_date", "data_actual_end_date", *cols)
    return balances.join(acc, (F.col("account_rk") == F.col("_rk"))
                         & valid_on(F.col("on_date"), F.col("data_actual_date"), F.col("data_actual_end_date")))


def fx_revaluation(balances: DataFrame, accounts: DataFrame, rates: RateCalendar, days: list[dt.date]) -> DataFrame:
    """Foreign-currency balances at the day's rate, against the rouble balance carried along."""
    rows = _with_valid_version(balances.where(F.col("on_date").isin(days)), accounts, ["currency_code", "currency_rk"])
    rated = rates.attach(rows.where(~is_rub(F.col("currency_code"))), "currency_rk", "on_date")
    revalued = money(convert(F.col("balance_out"), F.col("rate"), 2))
    return rated.select("on_date", "account_rk", "currency_code", "balance_out",
                        F.col("balance_out_rub").alias("carried_rub"), revalued.alias("revalued_rub"),
                        (revalued - F.col("balance_out_rub")).cast("decimal(24,8)").alias("difference"))


def currency_exposure(balances: DataFrame, accounts: DataFrame, days: list[dt.date]) -> DataFrame:
    rows = _with_valid_version(balances.where(F.col("on_date").isin(days)), accounts,
                               ["currency_code", "char_type"])
    return rows.groupBy("on_date", "currency_code", "char_type").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance_out").cast(SUM_MONEY).alias("balance_native"),
        F.sum("balance_out_rub").cast(SUM_MONEY).alias("balance_rub"))


def daily_balance_sheet_totals(balances: DataFrame, accounts: DataFrame, first: dt.date,
                               last: dt.date) -> DataFrame:
    rows = _with_valid_version(balances.where(F.col("on_date").between(F.lit(first), F.lit(last))), accounts,
                               ["char_type"])
    return rows.groupBy("on_date", "char_type").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance_out_rub").cast(SUM_MONEY).alias("total_rub"),
        F.count_if(F.col("balance_out_rub") < 0).alias("negative_accounts"))


def late_postings(postings: DataFrame) -> DataFrame:
    """Per posting day: rows landed more than a day late, the largest lag and the first late load."""
    lag = F.datediff(F.to_date("loaded_at"), F.col("oper_date"))
    late = postings.select("oper_date", "loaded_at", lag.alias("lag_days")).where(F.col("lag_days") > 1)
    return late.groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("late_rows"), F.max("lag_days").cast("int").alias("max_lag_days"),
        F.min("loaded_at").alias("first_late_load"))


def balance_source_reconciliation(source: DataFrame, computed: DataFrame, first: dt.date,
                                  last: dt.date) -> DataFrame:
    src = source.where(F.col("on_date").between(F.lit(first), F.lit(last))).select(
        "on_date", "account_rk", F.col("balance_out").alias("source_balance"))
    comp = computed.where(F.col("on_date").between(F.lit(first), F.lit(last))).select(
        "on_date", "account_rk", F.col("balance_out").alias("computed_balance"))
    j = src.join(comp, ["on_date", "account_rk"], "left")
    diff = (F.col("source_balance") - F.col("computed_balance")).cast("decimal(24,8)")
    status = (F.when(F.col("source_balance").isNull(), F.lit("missing_source"))
              .when(F.col("computed_balance").isNull(), F.lit("missing_computed"))
              .when(diff == 0, F.lit("match")).otherwise(F.lit("mismatch")))
    return j.select("on_date", "account_rk", "source_balance", "computed_balance", diff.alias("difference"),
                    status.alias("status"))


def top_accounts_by_turnover(turnover: DataFrame, top: int = 10, buckets: int = 64) -> DataFrame:
    """The `top` accounts by rouble turnover per month.

    Ranking is two-phase so no task holds a whole month: each month's accounts
    are split by a hash of account_rk, every bucket keeps its own top
    candidates, and only those candidates meet in the final ranking.
    """
    per_month = (turnover.withColumn("month", F.trunc("on_date", "month"))
                 .groupBy("month", "account_rk")
                 .agg(F.sum(F.coalesce("credit_amount_rub", F.lit(0)) + F.coalesce("debet_amount_rub", F.lit(0)))
                      .cast("decimal(38,8)").alias("turnover_rub")))
    order = [F.col("turnover_rub").desc(), F.col("account_rk").asc()]
    bucket = F.pmod(F.xxhash64("account_rk"), F.lit(buckets))
    local = (per_month.withColumn("_b", bucket)
             .withColumn("_r", F.row_number().over(Window.partitionBy("month", "_b").orderBy(*order)))
             .where(F.col("_r") <= top))
    ranked = local.withColumn("rank", F.row_number().over(Window.partitionBy("month").orderBy(*order)))
    return ranked.where(F.col("rank") <= top).select("month", F.col("rank").cast("int"), "account_rk",
                                                     "turnover_rub")


def approx_active_accounts_per_day(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    legs = posting_legs(postings)
    return legs.groupBy(F.col("on_date").alias("oper_date")).agg(
        F.approx_count_distinct("account_rk", rsd).cast("double").alias("active_accounts"))


def approx_posting_amount_quantiles(postings: DataFrame, accounts: DataFrame,
                                    accuracy: int = 100000) -> DataFrame:
    amounts = postings.where(F.col("credit_amount").isNotNull()).select(
        "oper_date", "credit_account_rk", "credit_amount")
    coded = attach_segment_value(amounts, "credit_account_rk", "oper_date", segments(accounts, "currency_code"),
                                 "currency_code", "currency_code").where(F.col("currency_code").isNotNull())
    q = F.percentile_approx(F.col("credit_amount").cast("double"), [0.5, 0.9, 0.99], accuracy)
    return (coded.groupBy(F.trunc("oper_date", "month").alias("month"), "currency_code")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("month", "currency_code", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"),
                    F.col("_q")[2].alias("p99")))


def approx_counterparty_reach(postings: DataFrame, log2_buckets: int = 14) -> DataFrame:
    """Counterparties per account by sketches, which stay small for accounts with few of them."""
    pairs = F.array_distinct(F.array(
        F.struct(F.col("credit_account_rk").alias("account_rk"), F.col("debet_account_rk").alias("cp")),
        F.struct(F.col("debet_account_rk").alias("account_rk"), F.col("credit_account_rk").alias("cp"))))
    rows = postings.select(F.inline(pairs))
    return rows.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("postings"), F.hll_sketch_estimate(F.hll_sketch_agg("cp", log2_buckets)).cast("double").alias("counterparties"))
