"""Subtotals, running balances, merged versions, declared types and overlapping runs, each against a plain count."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from ledgerwerk.operators.audit import hourly_peaks, overlapping_runs, runs_by_hour
from ledgerwerk.operators.profile import declared_types
from ledgerwerk.operators.rates import RateCalendar, as_of
from ledgerwerk.plans import audit, checks, marts
from ledgerwerk.schemas import MD_CURRENCY_D, REPORT_MEASURES
from tests.conftest import assert_same_rows, data_dir

LEVELS = ["chapter", "section_number", "ledger1_account", "ledger_account"]


def test_each_level_adds_up_to_the_one_above(spark):
    folder = data_dir("sf0.001")
    rows = marts.form_101_subtotals(spark, folder).collect()
    by_level = defaultdict(dict)
    for r in rows:
        by_level[r.level][(r.from_date, r.characteristic, *(r[c] for c in LEVELS))] = [r[m] for m in REPORT_MEASURES]
    sheet = marts.form_101_strict(spark, folder, marts.ALL_REPORT_DATES).collect()
    assert sorted(str([r[m] for m in REPORT_MEASURES]) for r in sheet) == sorted(map(str, by_level["ledger"].values()))
    assert len(rows) == sum(map(len, by_level.values()))
    for kept, (above, below) in zip((3, 2, 1), (("first_order", "ledger"), ("section", "first_order"), ("chapter", "section"))):
        sums = defaultdict(list)
        for key, values in by_level[below].items():
            sums[key[:2 + kept] + (None,) * (4 - kept)].append(values)
        assert by_level[above] == {k: [sum(x) if (x := [v for v in column if v is not None]) else None for column in zip(*v)]
                                   for k, v in sums.items()}


def test_rates_as_of_equal_the_daily_calendar(spark):
    folder = data_dir("sf0.001")
    got = checks.rate_as_of(spark, folder)
    calendar = RateCalendar(spark.read.parquet(f"{folder}/md_exchange_rate_d.parquet"))
    columns = ["on_date", "account_rk", "currency_rk", "credit", "debit"]
    want = calendar.attach(got.select(*columns), "currency_rk", "on_date")
    assert Counter(got.select(*columns, "rate").collect()) == Counter(want.select(*columns, "rate").collect())
    assert got.count() == 2 * spark.read.parquet(f"{folder}/ft_posting_f.parquet").count()
    assert got.select("rate").distinct().count() > 50


def test_facts_of_a_busy_key_stay_in_their_tasks(spark):
    def d(n):
        return dt.date(2018, 1, n)
    changes = spark.createDataFrame([(1, d(3), "a"), (1, d(5), "b"), (1, d(9), None), (2, d(1), "c")], "key int, day date, value string")
    facts = spark.createDataFrame([(k, d(n), i) for k in (1, 2, 3, None) for n in (2, 3, 4, 5, 8, 9, 10) for i in range(4)],
                                  "key int, day date, i int").repartition(4, "i", "day")
    tasks = facts.where("key = 1").select(F.spark_partition_id()).distinct().count()
    got = as_of(facts, changes, "key", "day", "value")
    assert got.columns == ["key", "day", "i", "value"] and got.count() == facts.count()
    assert {(r.day.day, r.value) for r in got.where("key = 1").collect()} == {
        (2, None), (3, "a"), (4, "a"), (5, "b"), (8, "b"), (9, None), (10, None)}
    assert {(r.key, r.value) for r in got.where("key IS NULL OR key > 1").collect()} == {(2, "c"), (3, None), (None, None)}
    assert got.where("key = 1").select(F.spark_partition_id()).distinct().count() == tasks > 1


def test_subtotals_read_the_sheet_once_it_is_made(spark):
    files = marts.form_101_subtotals(spark, data_dir("sf0.001")).inputFiles()
    assert not [f for f in files if "ft_posting_f" in f or "md_account_d" in f]


def test_one_violation_of_each_kind(spark):
    rows = [(None, dt.date(2018, 1, 1), None, "8100", "RUB"), (2, dt.date(2017, 1, 1), None, "810", " é")]
    got = {r.column_name: r for r in declared_types(spark.createDataFrame(rows, MD_CURRENCY_D.schema), MD_CURRENCY_D).collect()}
    assert [tuple(got[c])[2:] for c in ("currency_rk", "data_actual_date", "data_actual_end_date", "currency_code")] == [
        (2, 1, 1, "2", "2", None, 1, 0), (2, 0, 2, "2017-01-01", "2018-01-01", None, 0, 0), (2, 2, 0, None, None, None, 0, 0),
        (2, 0, 2, "810", "8100", 4, 0, 1)]
    empty = declared_types(spark.createDataFrame([], MD_CURRENCY_D.schema), MD_CURRENCY_D).collect()
    assert {tuple(r)[2:] for r in empty} == {(0, 0, 0, None, None, None, 0, 0)}


def test_declared_types_of_all_tables(spark, sf):
    got = {(r.table_name, r.column_name): r for r in checks.declared_types_check(spark, sf).collect()}
    assert len({t for t, _ in got}) == 7
    rate, landed = got["md_exchange_rate_d", "reduced_cource"], got["ft_posting_f", "loaded_at"]
    assert rate.nulls == 1 and not rate.lowest.endswith("0") and "E" not in rate.lowest and len(landed.highest) == 26


def test_overlaps_equal_a_comparison_of_all_pairs(spark, sf):
    assert_same_rows(audit.overlapping_runs(spark, sf), sf, audit.OVERLAPPING_RUNS_SQL)


def test_overlaps_across_hours(spark):
    rng, start = random.Random(6), dt.datetime(2018, 1, 1)
    times = [start + dt.timedelta(minutes=15 * rng.randrange(40)) for _ in range(60)]
    runs = [(i, "p", t, t + dt.timedelta(minutes=15 * rng.choice([0, 1, 2, 9, 30]))) for i, t in enumerate(times)]
    odd = [(90, "p", start, None), (91, "p", start, start - dt.timedelta(hours=1))]
    logs = spark.createDataFrame([(*r, "ok") for r in runs + odd],
                                 "log_id long, process_name string, start_time timestamp_ntz, end_time timestamp_ntz, status string")
    by_hour = runs_by_hour(logs)
    got = {r.log_id: (r.overlapping, r.peak) for r in overlapping_runs(logs, by_hour).collect()}

    def under_way(t):
        return sum(a <= t <= b for _, _, a, b in runs)
    assert got == {i: (sum(c <= b and d >= a for _, _, c, d in runs) - 1, max(under_way(t) for t in times if a <= t <= b))
                   for i, _, a, b in runs}
    peaks = {r.hour: r.peak for r in hourly_peaks(by_hour).collect()}
    assert peaks[start + dt.timedelta(hours=5)] == max(under_way(start + dt.timedelta(hours=5, minutes=m)) for m in range(60))
