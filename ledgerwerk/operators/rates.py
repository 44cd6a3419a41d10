"""Exchange-rate lookup: the rate in force for a currency on a day.

A rate row covers data_actual_date..data_actual_end_date inclusive (a null end
is open); among covering rows with a non-null rate the latest start wins; with
none the rate is 1.  Rates are a small dimension (currencies x business days),
so the lookup expands them to one row per currency and day once and joins on
(currency_rk, day).  Days after the last bounded day are served by one extra
calendar day carrying the open-ended rates, so the calendar stays bounded by
the rate table itself and never by the facts.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerwerk.schemas import RATE

DEFAULT_RATE = 1


class RateCalendar:
    """Per-currency daily rates derived from md_exchange_rate_d."""

    def __init__(self, rates: DataFrame):
        usable = (rates.where(F.col("reduced_cource").isNotNull())
                  .select("currency_rk", "data_actual_date", "data_actual_end_date",
                          F.col("reduced_cource").cast(RATE).alias("rate")))
        bound = usable.agg(F.max(F.coalesce("data_actual_end_date", "data_actual_date"))).first()[0]
        self.spark = rates.sparkSession
        self.bound: dt.date | None = bound
        if bound is None:
            self.days = self.spark.createDataFrame(
                [], "currency_rk bigint, rate_day date, rate decimal(14,8)")
            return
        last = F.lit(bound)
        closed_end = F.least(F.coalesce("data_actual_end_date", last), last)
        covered = (usable.where(closed_end >= F.col("data_actual_date"))
                   .select("currency_rk", "data_actual_date", "rate",
                           F.explode(F.sequence("data_actual_date", closed_end)).alias("rate_day")))
        tail = (usable.where(F.col("data_actual_end_date").isNull())
                .select("currency_rk", "data_actual_date", "rate",
                        F.lit(bound + dt.timedelta(days=1)).alias("rate_day")))
        self.days = (covered.unionByName(tail)
                     .groupBy("currency_rk", "rate_day")
                     .agg(F.max_by("rate", "data_actual_date").alias("rate")))

    def lookup_day(self, day: Column) -> Column:
        """The calendar day that holds the rate for `day`."""
        if self.bound is None:
            return day
        return F.least(day, F.lit(self.bound + dt.timedelta(days=1)))

    def attach(self, df: DataFrame, currency_col: str, day_col: str,
               out: str = "rate", with_source: str | None = None) -> DataFrame:
        """Left-join the rate of (currency_col, day_col); default 1 when none applies.  Rows stay in their tasks."""
        cal = self.days.select(F.col("currency_rk").alias("_rc"), F.col("rate_day").alias("_rd"),
                               F.col("rate").alias("_rate"))
        joined = df.join(F.broadcast(cal), (F.col(currency_col) == F.col("_rc"))
                         & (self.lookup_day(F.col(day_col)) == F.col("_rd")), "left")
        if with_source:
            joined = joined.withColumn(
                with_source, F.when(F.col("_rate").isNull(), F.lit("default")).otherwise(F.lit("table")))
        return (joined.withColumn(out, F.coalesce(F.col("_rate"), F.lit(DEFAULT_RATE).cast(RATE)))
                .drop("_rc", "_rd", "_rate"))


def rate_changes(rates: DataFrame) -> DataFrame:
    """(currency_rk, day, rate) for every day on which the rate in force may change; null where none applies from then on."""
    usable = rates.where(F.col("reduced_cource").isNotNull())
    days = usable.select("currency_rk", F.explode(F.array(
        "data_actual_date", F.date_add("data_actual_end_date", 1))).alias("day")).where("day IS NOT NULL").distinct()
    in_force = (F.col("data_actual_date") <= F.col("day")) & (F.coalesce("data_actual_end_date", "day") >= F.col("day"))
    rate = F.when(in_force, F.struct("data_actual_date", F.col("reduced_cource").cast(RATE).alias("rate")))
    return days.join(usable, "currency_rk").groupBy("currency_rk", "day").agg(F.max(rate)["rate"].alias("rate"))


def as_of(facts: DataFrame, changes: DataFrame, key: str, at: str, value: str) -> DataFrame:
    """`facts` with the `value` that `changes` (key, at, value) last gave for their key, null before the first.

    The value is found once for each key and time among the facts.  These are few next to the facts, such as
    currencies and days, so they are sent to all tasks and the facts stay where they are, however busy a key is.
    """
    change = F.struct(value)
    asked = facts.select(key, at).distinct().withColumn("asked", F.lit(True))
    both = asked.unionByName(changes.select(key, at, change.alias("change")), allowMissingColumns=True)
    so_far = Window.partitionBy(key).orderBy(at, F.col("asked").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = both.withColumn("latest", F.last("change", True).over(so_far)).where("asked").select(
        F.col(key).alias("_key"), F.col(at).alias("_at"), F.col("latest")[value].alias(value))
    same = F.col(key).eqNullSafe(F.col("_key")) & F.col(at).eqNullSafe(F.col("_at"))
    return facts.join(F.broadcast(found), same, "left").drop("_key", "_at")
