"""Daily account balances: the opening snapshot, a one-day step and a whole range.

The balance recurrence rounds every day:
    asset:     b[d] = round(b[d-1] + debit[d] - credit[d], 2)
    liability: b[d] = round(b[d-1] - debit[d] + credit[d], 2)
applied to native and rouble amounts alike, half away from zero.

For a range the job does not loop over days, and idle days cost nothing until
the rows are laid out: a balance is a span of days from one movement to the
next.  Once a balance has two decimals, round(b + x) equals b + round(x) except on a half-kopeck tie whose
rounding direction flips because b + x and x have opposite signs.  So the
range is one running window sum per account of the rounded daily movements,
and the rare ties that a day has behind it are folded in order to correct it.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerwerk.errors import LedgerCheckError, fail_if_any
from ledgerwerk.functions.money import money, side_sign, valid_on, valid_side
from ledgerwerk.operators.rates import RateCalendar
from ledgerwerk.operators.turnover import ACCOUNTS_PER_TASK, month_tasks
from ledgerwerk.schemas import MONEY

BALANCE_COLUMNS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]
DEFAULT_SEED = dt.date(2017, 12, 31)


def _d(value) -> dt.date:
    return value if isinstance(value, dt.date) else dt.date.fromisoformat(str(value))


def opening_snapshot(balances: DataFrame, accounts: DataFrame, rates: RateCalendar,
                     seed=DEFAULT_SEED) -> DataFrame:
    """Seed rows: source balances on the seed date joined to every account version.

    balance_out is copied; balance_out_rub uses the balance row's own currency
    and is rounded once to kopecks.  Unknown accounts drop out; an account with
    k versions yields k identical rows.
    """
    seed = _d(seed)
    src = balances.where(F.col("on_date") == F.lit(seed)).select(
        "on_date", "account_rk", "currency_rk", "balance_out")
    joined = src.join(accounts.select("account_rk"), "account_rk")
    rated = rates.attach(joined, "currency_rk", "on_date")
    return rated.select(
        "on_date", "account_rk", money("balance_out").alias("balance_out"),
        money(F.round(money("balance_out") * F.col("rate"), 2)).alias("balance_out_rub"))


def _clipped_versions(accounts: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    lo = F.greatest(F.col("data_actual_date"), F.lit(start))
    hi = F.least(F.col("data_actual_end_date"), F.lit(end))
    return (accounts.select("account_rk", "char_type", lo.alias("lo"), hi.alias("hi"))
            .where(F.col("lo") <= F.col("hi")))


def _seed_per_account(snapshot: DataFrame, seed: dt.date) -> DataFrame:
    """One seed row per account (snapshot repeats for several versions are identical)."""
    return (snapshot.where(F.col("on_date") == F.lit(seed)).groupBy("account_rk")
            .agg(F.max("balance_out").alias("b0"), F.max("balance_out_rub").alias("r0")))


def missing_prior_balance_days(accounts: DataFrame, seed_ok: DataFrame,
                               seed: dt.date, end: dt.date) -> DataFrame:
    """Per account, the earliest day in seed+1..end valid without a balance the day before.

    Validity intervals are merged into runs; the first run may only start on
    seed+1 when the account has a usable seed balance, and every later run
    starts after a gap, so its first day has no balance the day before.
    `seed_ok` holds the account_rk values with a usable seed balance.
    """
    start = seed + dt.timedelta(days=1)
    v = _clipped_versions(accounts, start, end)
    w = Window.partitionBy("account_rk").orderBy("lo", "hi").rowsBetween(Window.unboundedPreceding, -1)
    runs = (v.withColumn("_reach", F.max("hi").over(w))
            .where(F.col("_reach").isNull() | (F.col("lo") > F.date_add("_reach", 1)))
            .select("account_rk", F.col("lo").alias("run_start")))
    ok = seed_ok.select("account_rk", F.lit(True).alias("_seeded")).distinct()
    return (runs.join(ok, "account_rk", "left")
            .where(~((F.col("run_start") == F.lit(start)) & F.coalesce("_seeded", F.lit(False))))
            .groupBy("account_rk").agg(F.min("run_start").alias("on_date")))


def check_range_inputs(accounts: DataFrame, seeds: DataFrame, seed: dt.date, end: dt.date) -> None:
    """Raise before anything is written if the range cannot be computed."""
    start = seed + dt.timedelta(days=1)
    v = _clipped_versions(accounts, start, end)
    fail_if_any(v.where(~F.coalesce(valid_side(F.col("char_type")), F.lit(False))),
                "account side is neither Cyrillic A nor Cyrillic P")
    w = Window.partitionBy("account_rk").orderBy("lo", "hi")
    fail_if_any(v.withColumn("_prev_hi", F.lag("hi").over(w)).where(F.col("lo") <= F.col("_prev_hi")),
                "an account has two versions valid on one day")
    seed_ok = seeds.where(F.col("b0").isNotNull()).select("account_rk")
    fail_if_any(missing_prior_balance_days(accounts, seed_ok, seed, end),
                "no balance on the day before a day the account is valid")


def _turnover_per_account_day(turnover: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One turnover row per account and day (repeats for several versions are identical)."""
    return (turnover.where(F.col("on_date").between(F.lit(start), F.lit(end)))
            .groupBy("account_rk", "on_date")
            .agg(F.max("debet_amount").alias("D"), F.max("credit_amount").alias("C"),
                 F.max("debet_amount_rub").alias("Dr"), F.max("credit_amount_rub").alias("Cr")))


MOVE = "decimal(24,8)"
#: Holds every rounded balance that fits into MONEY, in less space.
KOPECKS = "decimal(17,2)"


def _movement(sign, debit: str, credit: str):
    return (sign * (F.coalesce(F.col(debit), F.lit(0)) - F.coalesce(F.col(credit), F.lit(0)))).cast(MOVE)


def _is_tie(x):
    scaled = F.abs(x) * F.lit(100).cast("decimal(3,0)")
    return (scaled - F.floor(scaled)) == F.lit(Decimal("0.5"))


BALANCE_SCHEMA = "on_date date, account_rk bigint, balance_out decimal(23,8), balance_out_rub decimal(23,8)"


def _tie_shift(ties):
    """What the ties so far add to a running sum of rounded movements.

    A half kopeck rounds away from zero, so a movement that ends in one rounds the other way when the balance
    that it leads to has the other sign.  `ties` holds such movements in order, each with the sum before it.
    """
    def step(shift, tie):
        after = tie["before"] + shift + tie["x"]
        other_way = F.when(tie["x"] < 0, F.lit(Decimal("0.01"))).otherwise(F.lit(Decimal("-0.01")))
        return (shift + F.when((after < 0) != (tie["x"] < 0), other_way).otherwise(F.lit(Decimal("0.00")))).cast(MOVE)

    return F.aggregate(ties, F.lit(0).cast(MOVE), step)


#: A task keeps about so many movements in several sorted copies at once, a kilobyte for each.
MOVES_PER_TASK = 250_000


def _by_account(moves: DataFrame, count: int) -> DataFrame:
    """`moves` dealt to tasks by account, in more tasks than their size in bytes asks for if there are many."""
    if count < MOVES_PER_TASK:
        return moves.repartition("account_rk")
    # Joins keep no fewer partitions than the session's number.
    least = int(moves.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return moves.repartition(max(least, count // MOVES_PER_TASK + 1), "account_rk")


def balance_spans(snapshot: DataFrame, turnover: DataFrame, accounts: DataFrame,
                  seed=DEFAULT_SEED, end=dt.date(2018, 6, 30), check: bool = True, moves: int = 0) -> DataFrame:
    """The closing balances of `balance_range` as spans: each holds from `on_date` through `until`.

    All steps are done per account, so its turnover is shuffled once.  `moves`, the number of turnover rows of the
    range where it is known, bounds what a task holds.
    """
    seed, end = _d(seed), _d(end)
    start = seed + dt.timedelta(days=1)
    seeds = _seed_per_account(snapshot, seed)
    if check:
        check_range_inputs(accounts, seeds, seed, end)
    v = _clipped_versions(accounts, start, end)
    sides = ("debet_amount", "credit_amount")
    # Rouble amounts travel as what they add to the native ones: nothing for rouble accounts, which takes less space.
    moved = turnover.select("account_rk", "on_date", *sides, *[(F.col(f"{c}_rub") - F.coalesce(c, F.lit(0))).alias(f"{c}_rub") for c in sides])
    # A version's first day starts a span, with or without turnover.
    days = _by_account(moved.unionByName(v.select("account_rk", F.col("lo").alias("on_date")), allowMissingColumns=True), moves)
    days = days.withColumns({f"{c}_rub": money(F.coalesce(c, F.lit(0)) + F.col(f"{c}_rub")) for c in sides})
    rows = _turnover_per_account_day(days, start, end).join(v, "account_rk").where("on_date BETWEEN lo AND hi").join(
        seeds, "account_rk", "left")
    sign = side_sign(F.col("char_type"))
    rows = rows.select("account_rk", "on_date", "hi", "b0", "r0",
                       _movement(sign, "D", "C").alias("x"), _movement(sign, "Dr", "Cr").alias("y"))
    first = F.col("on_date") == F.lit(start)
    by_day = Window.partitionBy("account_rk").orderBy("on_date")
    run = by_day.rowsBetween(Window.unboundedPreceding, 0)
    for x, seed_col in (("x", "b0"), ("y", "r0")):
        rows = rows.withColumn(f"{x}_term", F.when(first, F.round(F.col(seed_col) + F.col(x), 2)).otherwise(F.round(F.col(x), 2)))
    rows = rows.withColumns({"next": F.lead("on_date").over(by_day), **{f"{x}_base": F.sum(f"{x}_term").over(run) for x in ("x", "y")}})
    rows = rows.withColumns({f"{x}_ties": F.collect_list(F.when(~first & _is_tie(F.col(x)), F.struct(
        (F.col(f"{x}_base") - F.col(f"{x}_term")).alias("before"), F.col(x).alias("x")))).over(run) for x in ("x", "y")})
    return rows.select("on_date", F.least("hi", F.date_sub("next", 1)).alias("until"), "account_rk", *[
        money(F.col(f"{x}_base") + _tie_shift(F.col(f"{x}_ties"))).alias(name)
        for x, name in (("x", "balance_out"), ("y", "balance_out_rub"))])


def each_day(spans: DataFrame) -> DataFrame:
    """One row for each day of each span."""
    return spans.select(F.explode(F.sequence("on_date", "until")).alias("on_date"), *BALANCE_COLUMNS[1:])


def on_days(spans: DataFrame, days: list[dt.date]) -> DataFrame:
    """The rows of `each_day` for some days, without laying out the others."""
    held = reduce(lambda a, b: a | b, [F.lit(d).between(F.col("on_date"), F.col("until")) for d in days])
    each = spans.where(held).select("*", F.explode(F.array(*[F.lit(d) for d in days])).alias("day"))
    return each.where("day BETWEEN on_date AND until").select(F.col("day").alias("on_date"), *BALANCE_COLUMNS[1:])


def days_by_month(spans: DataFrame, accounts: int = 0) -> DataFrame:
    """`each_day`, with a month of many accounts in each task, sorted by account, for a table that is replaced by day.

    Spans are cut at the ends of months and dealt to tasks before their days are laid out, which moves far fewer rows.
    Their size says little about how many days they hold, so the number of `accounts` sets how many tasks share a month.
    Balances have two decimals here, which is all that they need when they are stored.
    """
    months = spans.withColumn("month", F.explode(F.sequence(F.trunc("on_date", "month"), F.trunc("until", "month"), F.expr("INTERVAL 1 MONTH"))))
    cut = months.select("month", F.greatest("on_date", "month").alias("on_date"), F.least("until", F.last_day("month")).alias("until"),
                        "account_rk", F.col("balance_out").cast(KOPECKS).alias("balance_out"),
                        (F.col("balance_out_rub") - F.coalesce("balance_out", F.lit(0))).cast("decimal(18,2)").alias("balance_out_rub"))
    whole = (F.coalesce("balance_out", F.lit(0)) + F.col("balance_out_rub")).cast(KOPECKS)
    dealt = cut.repartitionById(*month_tasks(F.month("month"), accounts)).sortWithinPartitions("account_rk", "on_date")
    return each_day(dealt.withColumn("balance_out_rub", whole))


def balance_range(snapshot: DataFrame, turnover: DataFrame, accounts: DataFrame,
                  seed=DEFAULT_SEED, end=dt.date(2018, 6, 30), check: bool = True) -> DataFrame:
    """Closing balance of every valid account for every day seed+1..end.

    `snapshot` holds the balances on the seed date (opening_snapshot rows or
    any stored balance slice of that day); `turnover` holds account_turnover
    rows.  Fails, before computing anything, on a missing prior balance, an
    invalid side or two versions valid on one day.
    """
    if _d(end) <= _d(seed):
        return snapshot.sparkSession.createDataFrame([], BALANCE_SCHEMA)
    return each_day(balance_spans(snapshot, turnover, accounts, seed, end, check))


def balance_day(previous: DataFrame, turnover: DataFrame, accounts: DataFrame, day,
                check: bool = True) -> DataFrame:
    """One day's balances from the previous day's stored balances and the day's turnover."""
    day = _d(day)
    prev_day = day - dt.timedelta(days=1)
    versions = accounts.where(valid_on(F.lit(day), F.col("data_actual_date"), F.col("data_actual_end_date"))) \
        .select("account_rk", "char_type")
    prev = (previous.where(F.col("on_date") == F.lit(prev_day)).groupBy("account_rk")
            .agg(F.max("balance_out").alias("b0"), F.max("balance_out_rub").alias("r0")))
    if check:
        fail_if_any(versions.where(~F.coalesce(valid_side(F.col("char_type")), F.lit(False))),
                    "account side is neither Cyrillic A nor Cyrillic P")
        fail_if_any(versions.groupBy("account_rk").count().where(F.col("count") > 1),
                    "an account has two versions valid on one day")
        fail_if_any(versions.join(prev.where(F.col("b0").isNotNull()), "account_rk", "left_anti"),
                    f"no balance on {prev_day} for an account valid on {day}")
    tv = _turnover_per_account_day(turnover, day, day).drop("on_date")
    sign = side_sign(F.col("char_type"))
    rows = versions.join(prev, "account_rk").join(tv, "account_rk", "left")
    return rows.select(
        F.lit(day).alias("on_date"), "account_rk",
        money(F.round(F.col("b0") + _movement(sign, "D", "C"), 2)).alias("balance_out"),
        money(F.round(F.col("r0") + _movement(sign, "Dr", "Cr"), 2)).alias("balance_out_rub"))


__all__ = ["ACCOUNTS_PER_TASK", "opening_snapshot", "balance_range", "balance_spans", "balance_day", "check_range_inputs",
           "missing_prior_balance_days", "LedgerCheckError", "MONEY"]
