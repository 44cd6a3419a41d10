"""Form 101: the monthly turnover sheet per ledger account, chapter and side.

A report date r must be a month's first day; its period is the whole
previous month.  Measures are rouble equivalents split by whether the
account is a rouble account (`_rub`) or a foreign-currency one (`_val`).
Several report periods are computed in one plan: every row is tagged with
its period's first day, so one scan of the marts serves all months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwerk.errors import LedgerCheckError
from ledgerwerk.functions.money import is_rub, ledger_number, ledger_prefix, money, valid_on
from ledgerwerk.schemas import MONEY, REPORT_COLUMNS, REPORT_MEASURES

KEYS = ["ledger_account", "chapter", "characteristic"]


def report_period(report_date) -> tuple[dt.date, dt.date]:
    """(from_date, to_date) of the month before `report_date`; it must be a first day."""
    r = report_date if isinstance(report_date, dt.date) else dt.date.fromisoformat(str(report_date))
    if r.day != 1:
        raise LedgerCheckError(f"report date {r} is not the first day of a month")
    to_date = r - dt.timedelta(days=1)
    return to_date.replace(day=1), to_date


def month_starts(first: dt.date, last: dt.date) -> list[dt.date]:
    out, d = [], first.replace(day=1)
    while d <= last:
        out.append(d)
        d = (d.replace(day=28) + dt.timedelta(days=4)).replace(day=1)
    return out


def account_ledger_map(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Every account version paired with every chart version of its ledger (dates ignored).

    No chart row gives one row with a null chapter.  The chart is a small,
    fixed-size dimension, so Spark broadcasts it.
    """
    acc = accounts.select("account_rk", "data_actual_date", "account_number", "char_type", "currency_code")
    chart = ledger.select(F.col("ledger_account").alias("_ledger"), "chapter")
    joined = acc.join(chart, ledger_number(F.col("account_number")) == F.col("_ledger"), "left")
    return joined.select("account_rk", "data_actual_date",
                         ledger_prefix(F.col("account_number")).alias("ledger_account"), "chapter",
                         F.col("char_type").alias("characteristic"),
                         is_rub(F.col("currency_code")).alias("is_rub"))


def _split_sums(value: str, prefix: str) -> list:
    rub = F.col("is_rub")
    return [money(F.sum(F.when(rub, F.col(value)).otherwise(F.lit(0)))).alias(f"{prefix}_rub"),
            money(F.sum(F.when(rub, F.lit(0)).otherwise(F.col(value)))).alias(f"{prefix}_val"),
            money(F.sum(value)).alias(f"{prefix}_total")]


def _info(accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    return account_ledger_map(accounts, ledger).drop("data_actual_date")


def ledger_balances(balances: DataFrame, info: DataFrame, days_to_period: dict, prefix: str) -> DataFrame:
    """Balances of the given days, summed per (period, ledger, chapter, side)."""
    days = list(days_to_period)
    picked = balances.where(F.col("on_date").isin(days))
    mapping = F.create_map(*[x for d, p in days_to_period.items() for x in (F.lit(d), F.lit(p))])
    tagged = picked.select(mapping[F.col("on_date")].alias("from_date"), "account_rk", "balance_out_rub")
    return (tagged.join(info, "account_rk").groupBy("from_date", *KEYS)
            .agg(*_split_sums("balance_out_rub", prefix)))


def ledger_turnovers(turnover: DataFrame, info: DataFrame, months: list[dt.date]) -> DataFrame:
    """Debit and credit rouble turnover per (period, ledger, chapter, side)."""
    lo, hi = min(months), max(months)
    hi_end = (hi.replace(day=28) + dt.timedelta(days=4)).replace(day=1) - dt.timedelta(days=1)
    month = F.trunc("on_date", "month")
    picked = (turnover.where(F.col("on_date").between(F.lit(lo), F.lit(hi_end)))
              .withColumn("from_date", month).where(F.col("from_date").isin(months)))
    return (picked.join(info, "account_rk").groupBy("from_date", *KEYS)
            .agg(*_split_sums("debet_amount_rub", "turn_deb"), *_split_sums("credit_amount_rub", "turn_cre")))


def _periods(report_dates) -> list[tuple[dt.date, dt.date]]:
    return [report_period(r) for r in report_dates]


def form_101(balances: DataFrame, turnover: DataFrame, accounts: DataFrame, ledger: DataFrame,
             report_dates) -> DataFrame:
    """Form 101 rows for each report date, as the monthly procedure defines them.

    Opening groups join closing groups on (period, ledger_account), then
    turnover groups left-joined on the same; group keys come from the opening
    side and nothing is filled.
    """
    periods = _periods(report_dates)
    info = _info(accounts, ledger)
    opening = ledger_balances(balances, info, {f - dt.timedelta(days=1): f for f, _ in periods}, "balance_in")
    closing = ledger_balances(balances, info, {t: f for f, t in periods}, "balance_out")
    turns = ledger_turnovers(turnover, info, [f for f, _ in periods])
    closing = closing.select(F.col("from_date").alias("_cf"), F.col("ledger_account").alias("_cl"),
                             *[c for c in closing.columns if c.startswith("balance_out")])
    turns = turns.select(F.col("from_date").alias("_tf"), F.col("ledger_account").alias("_tl"),
                         *[c for c in turns.columns if c.startswith("turn_")])
    joined = (opening.join(closing, (F.col("from_date") == F.col("_cf")) & (F.col("ledger_account") == F.col("_cl")))
              .join(turns, (F.col("from_date") == F.col("_tf")) & (F.col("ledger_account") == F.col("_tl")), "left"))
    return joined.select(
        "from_date", F.last_day("from_date").alias("to_date"), "chapter", "ledger_account",
        "characteristic", *REPORT_MEASURES)


def _strict_classify(rows: DataFrame, day_col: str, accounts: DataFrame, ledger: DataFrame) -> DataFrame:
    """Attach ledger, chapter, side and rouble flag through versions valid on each row's day."""
    acc = accounts.select(F.col("account_rk").alias("_rk"), "data_actual_date", "data_actual_end_date",
                          "account_number", "char_type", "currency_code")
    with_acc = rows.join(acc, (F.col("account_rk") == F.col("_rk"))
                         & valid_on(F.col(day_col), F.col("data_actual_date"), F.col("data_actual_end_date")))
    chart = ledger.select(F.col("ledger_account").alias("_ledger"), "chapter", "start_date", "end_date")
    with_chart = with_acc.join(
        chart, (ledger_number(F.col("account_number")) == F.col("_ledger"))
        & valid_on(F.col(day_col), F.col("start_date"), F.col("end_date")), "left")
    return with_chart.select(
        *rows.columns, ledger_prefix(F.col("account_number")).alias("ledger_account"), "chapter",
        F.col("char_type").alias("characteristic"), is_rub(F.col("currency_code")).alias("is_rub"))


def form_101_strict(balances: DataFrame, turnover_strict: DataFrame, accounts: DataFrame,
                    ledger: DataFrame, report_dates) -> DataFrame:
    """One row per (period, chapter, ledger, side) present in any of the three parts.

    Each balance or turnover row is classified through the account and chart
    versions valid on its own date; the parts meet in a null-safe full join,
    done as a union and one aggregation rather than two outer joins.
    """
    periods = _periods(report_dates)
    open_days = {f - dt.timedelta(days=1): f for f, _ in periods}
    close_days = {t: f for f, t in periods}

    def balance_part(days: dict, prefix: str) -> DataFrame:
        mapping = F.create_map(*[x for d, p in days.items() for x in (F.lit(d), F.lit(p))])
        one_per_account = (balances.where(F.col("on_date").isin(list(days)))
                           .groupBy("on_date", "account_rk").agg(F.max("balance_out_rub").alias("balance_out_rub")))
        classified = _strict_classify(one_per_account, "on_date", accounts, ledger)
        return (classified.withColumn("from_date", mapping[F.col("on_date")])
                .groupBy("from_date", *KEYS).agg(*_split_sums("balance_out_rub", prefix)))

    months = [f for f, _ in periods]
    lo, hi = min(months), max(t for _, t in periods)
    turns = (turnover_strict.where(F.col("on_date").between(F.lit(lo), F.lit(hi)))
             .withColumn("from_date", F.trunc("on_date", "month")).where(F.col("from_date").isin(months)))
    turns = (_strict_classify(turns, "on_date", accounts, ledger).groupBy("from_date", *KEYS)
             .agg(*_split_sums("debet_amount_rub", "turn_deb"), *_split_sums("credit_amount_rub", "turn_cre")))
    parts = [balance_part(open_days, "balance_in"), turns, balance_part(close_days, "balance_out")]
    full = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    merged = full.groupBy("from_date", *KEYS).agg(*[money(F.max(m)).alias(m) for m in REPORT_MEASURES])
    return merged.select("from_date", F.last_day("from_date").alias("to_date"), "chapter", "ledger_account",
                         "characteristic", *REPORT_MEASURES)


def with_subtotals(sheet: DataFrame, ledger: DataFrame) -> DataFrame:
    """The rows of a strict sheet and their sums per first-order account, section and chapter of the chart.

    The chart's version in force on the period's last day counts.  Null groups stay apart from subtotals by `level`.
    """
    chart = ledger.select(F.col("ledger_account").alias("_ledger"), "section_number", "ledger1_account", "start_date", "end_date")
    in_force = ((F.col("ledger_account").try_cast("int") == F.col("_ledger")) & (F.col("start_date") <= F.col("to_date"))
                & (F.coalesce("end_date", "to_date") >= F.col("to_date")))
    places = sheet.select("to_date", "ledger_account").distinct().join(chart, in_force).groupBy("to_date", "ledger_account").agg(
        F.max_by(F.struct("section_number", "ledger1_account"), "start_date").alias("place")).select(
        "to_date", "ledger_account", "place.*")
    period, levels = ["from_date", "to_date", "characteristic"], ["chapter", "section_number", "ledger1_account", "ledger_account"]
    names = F.array(*[F.lit(n) for n in ("ledger", "first_order", "section", "chapter")])
    rows = sheet.join(places, ["to_date", "ledger_account"], "left")
    # Each level that is summed up sets one more of the lowest bits of the grouping id.
    level = F.element_at(names, (F.bit_count(F.grouping_id()) + 1).cast("int"))
    return rows.groupingSets([period + levels[:n] for n in (4, 3, 2, 1)], *period, *levels).agg(
        level.alias("level"), *[F.sum(m).cast(MONEY).alias(m) for m in REPORT_MEASURES]).select(
        "from_date", "to_date", "level", "characteristic", *levels, *REPORT_MEASURES)


def consistency_check(sheet: DataFrame) -> DataFrame:
    """split_ok: rub + val = total for all four groups (null as 0); drift: closing vs opening +- turnover."""
    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    split_ok = None
    for m in ("balance_in", "turn_deb", "turn_cre", "balance_out"):
        cond = (z(f"{m}_rub") + z(f"{m}_val")) == z(f"{m}_total")
        split_ok = cond if split_ok is None else (split_ok & cond)
    movement_a = z("balance_in_total") + z("turn_deb_total") - z("turn_cre_total")
    movement_p = z("balance_in_total") - z("turn_deb_total") + z("turn_cre_total")
    drift = (F.when(F.col("characteristic") == "А", z("balance_out_total") - movement_a)
             .when(F.col("characteristic") == "П", z("balance_out_total") - movement_p))
    return sheet.select("from_date", "chapter", "ledger_account", "characteristic",
                        split_ok.alias("split_ok"), drift.cast("decimal(26,8)").alias("drift"))


__all__ = ["report_period", "account_ledger_map", "form_101", "form_101_strict", "consistency_check",
           "ledger_balances", "ledger_turnovers", "REPORT_COLUMNS", "month_starts"]
