"""Data-quality checks over the detail layer: the rows that would break or bias the marts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwerk.functions.money import valid_on, valid_side
from ledgerwerk.operators.balances import missing_prior_balance_days
from ledgerwerk.operators.turnover import posting_legs
from ledgerwerk.operators.versions import attach_segment_value, segments
from ledgerwerk.schemas import SUM_MONEY

POSTING_COLUMNS = ["oper_date", "credit_account_rk", "debet_account_rk", "credit_amount", "debet_amount",
                   "loaded_at"]


def check_account_side(accounts: DataFrame) -> DataFrame:
    """Versions whose side is not exactly Cyrillic A or Cyrillic P."""
    return accounts.where(~F.coalesce(valid_side(F.col("char_type")), F.lit(False)))


def orphan_posting_legs(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Legs naming an account_rk absent from every account version, per leg, account and day.

    Legs are summed before the account lookup, so a busy account is one row per day there.
    """
    legs = posting_legs(postings).select(
        F.when(F.col("credit_n") == 1, F.lit("credit")).otherwise(F.lit("debit")).alias("leg"),
        "account_rk", F.col("on_date").alias("oper_date"),
        F.coalesce("credit", "debit").alias("amount"))
    daily = legs.groupBy("leg", "account_rk", "oper_date").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("amount").cast(SUM_MONEY).alias("amount"))
    return daily.join(accounts.select("account_rk"), "account_rk", "left_anti").select(
        "leg", "account_rk", "oper_date", "postings", "amount")


def unmatched_seed_balances(balances: DataFrame, accounts: DataFrame, seed: dt.date) -> DataFrame:
    return (balances.where(F.col("on_date") == F.lit(seed))
            .join(accounts.select("account_rk"), "account_rk", "left_anti")
            .select("on_date", "account_rk", "currency_rk", "balance_out"))


def missing_prior_balances(balances: DataFrame, accounts: DataFrame, seed: dt.date, end: dt.date) -> DataFrame:
    seed_ok = (balances.where((F.col("on_date") == F.lit(seed)) & F.col("balance_out").isNotNull())
               .select("account_rk").join(accounts.select("account_rk"), "account_rk", "left_semi"))
    return missing_prior_balance_days(accounts, seed_ok, seed, end).select("account_rk", "on_date")


def duplicate_postings(postings: DataFrame) -> DataFrame:
    """Groups of postings equal on the five business columns (nulls equal), with copies and deliveries."""
    keys = POSTING_COLUMNS[:5]
    return (postings.groupBy(*keys)
            .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct("loaded_at").alias("deliveries"))
            .where(F.col("copies") >= 2))


def unbalanced_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Posting rows with a finding: null or non-positive amount, one account on both legs,
    or unequal amounts between accounts whose valid versions share a currency."""
    c, d = F.col("credit_amount"), F.col("debet_amount")
    findings = F.array(
        F.when(c.isNull() | d.isNull(), F.lit("null_amount")),
        F.when((c <= 0) | (d <= 0), F.lit("non_positive")),
        F.when(F.col("credit_account_rk") == F.col("debet_account_rk"), F.lit("same_account")))
    simple = (postings.select(*POSTING_COLUMNS, F.explode(F.array_compact(findings)).alias("finding")))
    segs = segments(accounts, "currency_rk")
    candidates = postings.select(*POSTING_COLUMNS).where(c.isNotNull() & d.isNotNull() & (c != d))
    with_cur = attach_segment_value(candidates, "credit_account_rk", "oper_date", segs, "currency_rk", "_ccur")
    with_cur = attach_segment_value(with_cur, "debet_account_rk", "oper_date", segs, "currency_rk", "_dcur")
    mismatch = (with_cur.where(F.col("_ccur") == F.col("_dcur"))
                .select(*POSTING_COLUMNS, F.lit("amount_mismatch").alias("finding")))
    return simple.unionByName(mismatch)


def account_version_anomalies(accounts: DataFrame) -> DataFrame:
    """Inverted, overlapping or gapped versions and side, currency or number changes."""
    w = Window.partitionBy("account_rk").orderBy("data_actual_date")
    prev = {n: F.lag(n).over(w) for n in ("data_actual_end_date", "char_type", "currency_rk", "account_number")}
    rows = accounts.select("account_rk", "data_actual_date", "data_actual_end_date", "char_type",
                           "currency_rk", "account_number",
                           *[p.alias(f"_p_{n}") for n, p in prev.items()])
    has_prev = F.col("_p_data_actual_end_date").isNotNull() | F.col("_p_account_number").isNotNull()
    kinds = F.array(
        F.when(F.col("data_actual_end_date") < F.col("data_actual_date"), F.lit("inverted")),
        F.when(has_prev & (F.col("data_actual_date") <= F.col("_p_data_actual_end_date")), F.lit("overlap")),
        F.when(has_prev & (F.col("data_actual_date") > F.date_add("_p_data_actual_end_date", 1)), F.lit("gap")),
        F.when(has_prev & ~F.col("char_type").eqNullSafe(F.col("_p_char_type")), F.lit("side_change")),
        F.when(has_prev & ~F.col("currency_rk").eqNullSafe(F.col("_p_currency_rk")), F.lit("currency_change")),
        F.when(has_prev & ~F.col("account_number").eqNullSafe(F.col("_p_account_number")), F.lit("number_change")))
    return rows.select("account_rk", "data_actual_date", F.explode(F.array_compact(kinds)).alias("kind"))


def ledger_version_fanout(ledger: DataFrame, accounts: DataFrame) -> DataFrame:
    """Ledgers with several chart versions and the account rows the report counts repeatedly."""
    multi = (ledger.groupBy("ledger_account")
             .agg(F.count(F.lit(1)).alias("versions"), F.sort_array(F.collect_set("chapter")).alias("chapters"))
             .where(F.col("versions") >= 2))
    per_prefix = (accounts.groupBy(F.substring("account_number", 1, 5).alias("_prefix"))
                  .agg(F.count(F.lit(1)).alias("accounts")))
    joined = multi.join(per_prefix, F.lpad(F.col("ledger_account").cast("string"), 5, "0") == F.col("_prefix"),
                        "left")
    return joined.select("ledger_account", "versions", "chapters",
                         F.coalesce("accounts", F.lit(0)).cast("long").alias("accounts"))


def account_currency_mismatch(accounts: DataFrame, currencies: DataFrame) -> DataFrame:
    """Versions whose currency disagrees with the number, the currency table or its code."""
    cur = currencies.select(F.col("currency_rk").alias("_crk"), F.col("data_actual_date").alias("_cs"),
                            F.col("data_actual_end_date").alias("_ce"), F.col("currency_code").alias("_cc"))
    a = accounts.select("account_rk", "data_actual_date", "currency_rk", "currency_code", "account_number")
    joined = a.join(cur, F.col("currency_rk") == F.col("_crk"), "left")
    match = valid_on(F.col("data_actual_date"), F.col("_cs"), F.col("_ce")) & (F.col("_cc") == F.col("currency_code"))
    per_row = (joined.groupBy("account_rk", "data_actual_date", "currency_rk", "currency_code", "account_number")
               .agg(F.count("_crk").alias("_known"), F.max(F.coalesce(match, F.lit(False))).alias("_match")))
    kinds = F.array(
        F.when(~F.substring("account_number", 6, 3).eqNullSafe(F.col("currency_code")), F.lit("number")),
        F.when(F.col("_known") == 0, F.lit("unknown_currency")),
        F.when((F.col("_known") > 0) & ~F.col("_match"), F.lit("code")))
    return per_row.select("account_rk", "data_actual_date", F.explode(F.array_compact(kinds)).alias("kind"),
                          "currency_rk", "currency_code")


def rate_interval_anomalies(rates: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Per currency and day of first..last: gaps, overlaps and null-only rates."""
    lo = F.greatest(F.col("data_actual_date"), F.lit(first))
    hi = F.least(F.coalesce(F.col("data_actual_end_date"), F.lit(last)), F.lit(last))
    covered = (rates.where(lo <= hi)
               .select("currency_rk", F.col("reduced_cource").isNull().alias("_null"),
                       F.explode(F.sequence(lo, hi)).alias("on_date"))
               .groupBy("currency_rk", "on_date")
               .agg(F.count(F.lit(1)).alias("covering"), F.max("_null").alias("_has_null")))
    days = (rates.select("currency_rk").distinct()
            .select("currency_rk", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("on_date")))
    full = days.join(covered, ["currency_rk", "on_date"], "left").select(
        "currency_rk", "on_date", F.coalesce("covering", F.lit(0)).cast("long").alias("covering"),
        F.coalesce("_has_null", F.lit(False)).alias("_has_null"))
    kinds = F.array(F.when(F.col("covering") == 0, F.lit("gap")),
                    F.when(F.col("covering") >= 2, F.lit("overlap")),
                    F.when(F.col("_has_null"), F.lit("null_rate")))
    return full.select("currency_rk", "on_date", F.explode(F.array_compact(kinds)).alias("kind"), "covering")


def balance_snapshot_diff(balances: DataFrame, old_day: dt.date, new_day: dt.date) -> DataFrame:
    old = balances.where(F.col("on_date") == F.lit(old_day)).select(
        "account_rk", F.col("balance_out").alias("old_balance"), F.col("currency_rk").alias("_oc"))
    new = balances.where(F.col("on_date") == F.lit(new_day)).select(
        F.col("account_rk").alias("_nrk"), F.col("balance_out").alias("new_balance"), F.col("currency_rk").alias("_nc"))
    j = old.join(new, F.col("account_rk") == F.col("_nrk"), "full")
    status = (F.when(F.col("account_rk").isNull(), F.lit("added"))
              .when(F.col("_nrk").isNull(), F.lit("removed"))
              .when(~F.col("old_balance").eqNullSafe(F.col("new_balance")) | ~F.col("_oc").eqNullSafe(F.col("_nc")),
                    F.lit("changed")))
    return (j.select(F.coalesce("account_rk", "_nrk").alias("account_rk"), status.alias("status"),
                     "old_balance", "new_balance").where(F.col("status").isNotNull()))
