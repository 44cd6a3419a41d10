"""Rules checked on small rows built here: parsing, rounding ties, a hand-computed month,
reloads, seeded edits, slice replacement, sketches and plan shape."""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwerk.errors import LedgerCheckError
from ledgerwerk.functions.text import date_status, parse_amount, parse_date, parse_integer
from ledgerwerk.operators.balances import ACCOUNTS_PER_TASK, BALANCE_SCHEMA, MOVES_PER_TASK, balance_range, balance_spans, days_by_month, each_day, on_days, opening_snapshot
from ledgerwerk.operators.rates import RateCalendar
from ledgerwerk.operators.report import form_101, report_period
from ledgerwerk.operators.turnover import account_turnover
from ledgerwerk.schemas import ACCOUNT_TURNOVER
from ledgerwerk.sources.csv_exchange import export_csv, typed_import
from ledgerwerk.sources.warehouse import Warehouse
from tests.conftest import data_dir, duck

D = dt.date
A, P = "А", "П"
ACC = "data_actual_date date, data_actual_end_date date, account_rk bigint, account_number string, " \
      "char_type string, currency_rk bigint, currency_code string"
RATES = "data_actual_date date, data_actual_end_date date, currency_rk bigint, reduced_cource decimal(14,8), " \
        "code_iso_num string"
POST = "oper_date date, credit_account_rk bigint, debet_account_rk bigint, credit_amount decimal(23,8), " \
       "debet_amount decimal(23,8)"
BAL = "on_date date, account_rk bigint, currency_rk bigint, balance_out decimal(23,8)"
LEDGER = "chapter string, ledger_account int, start_date date, end_date date"


def test_date_layouts_and_statuses(spark):
    cells = ["09.01.2018", "9.1.2018", "2018-01-09", "09-01-2018", "20180109", "01/09/2018",
             "null", "NULL", None, "31.02.2018", "01.02.18", "2018019"]
    df = spark.createDataFrame([(c,) for c in cells], "v string")
    got = df.select(parse_date(F.col("v")).alias("d"), date_status(F.col("v")).alias("s")).collect()
    assert [r.d for r in got[:6]] == [D(2018, 1, 9)] * 6
    assert [r.s for r in got] == ["ok"] * 6 + ["null"] * 3 + ["invalid"] * 3


def test_number_coercion(spark):
    df = spark.createDataFrame([(c,) for c in ["12", "-5", "12.5", "1e3", "x1", "abc", "1,5", "nan", "inf",
                                               "1.123456785"]], "v string")
    got = df.select(parse_integer(F.col("v")).alias("i"), parse_amount(F.col("v")).alias("a")).collect()
    assert [r.i for r in got[:5]] == [12, -5, None, None, None]
    assert got[3].a == Decimal("1000") and got[2].a == Decimal("12.5")
    assert all(r.a is None for r in got[5:9])
    assert got[9].a == Decimal("1.12345679")


def _brute_force(seed_b, moves):
    out, b = [], Decimal(seed_b)
    for m in moves:
        b = (b + m).quantize(Decimal("0.01"), rounding=ROUND_HALF_UP)
        out.append(b)
    return out


def test_balance_fold_handles_half_kopeck_ties(spark):
    # Account 1 crosses zero on a tie (the rounding direction flips); account 2 never does.
    accounts = spark.createDataFrame([(D(2017, 1, 1), D(2050, 12, 31), 1, "30102810000000000001", A, 1, "810"),
                                      (D(2017, 1, 1), D(2050, 12, 31), 2, "30102810000000000002", P, 1, "810")], ACC)
    seed = D(2017, 12, 31)
    snap = spark.createDataFrame([(seed, 1, Decimal("0.01"), Decimal("0.01")),
                                  (seed, 2, Decimal("5.00"), Decimal("5.00"))],
                                 "on_date date, account_rk bigint, balance_out decimal(23,8), "
                                 "balance_out_rub decimal(23,8)")
    rub_debits = [Decimal("-0.015"), Decimal("0.005"), Decimal("0.00000001"), Decimal("-0.005")]
    turnover = spark.createDataFrame(
        [(D(2018, 1, i + 1), 1, None, None, Decimal("0"), x) for i, x in enumerate(rub_debits)]
        + [(D(2018, 1, 2), 2, Decimal("1.25"), Decimal("1.255"), None, None)],
        "on_date date, account_rk bigint, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), "
        "debet_amount decimal(23,8), debet_amount_rub decimal(23,8)")
    rows = {(r.account_rk, r.on_date): r for r in balance_range(snap, turnover, accounts, seed, D(2018, 1, 5)).collect()}
    want = _brute_force("0.01", rub_debits + [Decimal(0)])
    assert [rows[(1, D(2018, 1, d))].balance_out_rub for d in range(1, 6)] == want
    want2 = _brute_force("5.00", [Decimal(0), Decimal("1.255"), Decimal(0), Decimal(0), Decimal(0)])
    assert [rows[(2, D(2018, 1, d))].balance_out_rub for d in range(1, 6)] == want2


def test_balance_range_equals_a_daily_loop(spark):
    rng, seed = random.Random(7), D(2017, 12, 31)
    cent = Decimal("0.01")
    moves = {(a, seed + dt.timedelta(days=n)): Decimal(rng.randrange(-40, 40)) / 2000 for a in range(1, 40) for n in range(1, 32)}
    starts = {a: Decimal(rng.randrange(-5, 5)) / 100 for a in range(1, 40)}
    accounts = spark.createDataFrame([(a, A, D(2017, 1, 1), D(2050, 12, 31)) for a in starts],
                                     "account_rk long, char_type string, data_actual_date date, data_actual_end_date date")
    money = ", ".join(f"{c} decimal(23,8)" for c in ("debet_amount", "credit_amount", "debet_amount_rub", "credit_amount_rub"))
    turnover = spark.createDataFrame([(a, day, x, None, None, x) for (a, day), x in moves.items()], f"account_rk long, on_date date, {money}")
    snapshot = spark.createDataFrame([(seed, a, b, b) for a, b in starts.items()],
                                     "on_date date, account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    want = {}
    for a, start in starts.items():
        own = rub = start
        for n in range(1, 32):
            day = seed + dt.timedelta(days=n)
            own, rub = ((own + moves[a, day]).quantize(cent, ROUND_HALF_UP), (rub - moves[a, day]).quantize(cent, ROUND_HALF_UP))
            want[a, day] = (own, rub)
    got = balance_range(snapshot, turnover, accounts, seed, D(2018, 1, 31)).collect()
    assert {(r.account_rk, r.on_date): (r.balance_out, r.balance_out_rub) for r in got} == want


def test_balance_range_fails_without_prior_balance(spark):
    accounts = spark.createDataFrame([(D(2018, 1, 10), D(2050, 12, 31), 7, "30102810000000000007", A, 1, "810")],
                                     ACC)
    snap = spark.createDataFrame([], "on_date date, account_rk bigint, balance_out decimal(23,8), "
                                     "balance_out_rub decimal(23,8)")
    turnover = spark.createDataFrame([], "on_date date, account_rk bigint, credit_amount decimal(23,8), "
                                         "credit_amount_rub decimal(23,8), debet_amount decimal(23,8), "
                                         "debet_amount_rub decimal(23,8)")
    with pytest.raises(LedgerCheckError):
        balance_range(snap, turnover, accounts, D(2017, 12, 31), D(2018, 1, 31))


def test_hand_computed_month(spark):
    accounts = spark.createDataFrame([
        (D(2017, 1, 1), D(2050, 12, 31), 1, "30102810000000000001", A, 1, "810"),
        (D(2017, 1, 1), D(2050, 12, 31), 2, "30102840000000000002", A, 2, "840"),
        (D(2017, 1, 1), D(2050, 12, 31), 3, "30220643000000000003", P, 1, "643"),
        (D(2017, 1, 1), D(2050, 12, 31), 4, "30126810000000000004", P, 1, "810")], ACC)
    rates = RateCalendar(spark.createDataFrame([
        (D(2017, 12, 31), D(2018, 1, 9), 2, Decimal("57.6"), "840"),
        (D(2018, 1, 10), None, 2, Decimal("56.1234"), "840")], RATES))
    seed = D(2017, 12, 31)
    balances = spark.createDataFrame([(seed, 1, 1, Decimal("1000")), (seed, 2, 2, Decimal("10")),
                                      (seed, 3, 1, Decimal("500")), (seed, 4, 1, Decimal("70"))], BAL)
    postings = spark.createDataFrame([(D(2018, 1, 9), 3, 1, Decimal("200"), Decimal("200")),
                                      (D(2018, 1, 10), 1, 2, Decimal("84.19"), Decimal("1.50"))], POST)
    ledger = spark.createDataFrame([(A, 30102, D(2000, 1, 1), None), (A, 30126, D(2000, 1, 1), None),
                                    (A, 30220, D(2000, 1, 1), None)], LEDGER)
    snap = opening_snapshot(balances, accounts, rates, seed)
    turn = account_turnover(postings, accounts, rates)
    assert turn.count() == 4
    days = balance_range(snap, turn, accounts, seed, D(2018, 1, 31))
    assert snap.unionByName(days).count() == 128
    sheet = {r.ledger_account: r for r in form_101(snap.unionByName(days), turn, accounts, ledger,
                                                    [D(2018, 2, 1)]).collect()}
    r = sheet["30102"]
    assert (r.balance_in_rub, r.balance_in_val, r.balance_in_total) == (1000, 576, 1576)
    assert (r.turn_deb_rub, r.turn_deb_val, r.turn_deb_total) == (200, Decimal("84.1851"), Decimal("284.1851"))
    assert (r.turn_cre_rub, r.turn_cre_val, r.turn_cre_total) == (Decimal("84.19"), 0, Decimal("84.19"))
    assert (r.balance_out_rub, r.balance_out_val, r.balance_out_total) == (Decimal("1115.81"), Decimal("660.19"),
                                                                           Decimal("1776.00"))
    assert sheet["30126"].turn_deb_total is None and sheet["30126"].balance_out_total == 70
    r = sheet["30220"]
    assert (r.turn_deb_rub, r.turn_deb_val, r.turn_deb_total) == (None, 0, None)
    assert (r.turn_cre_total, r.balance_out_total) == (200, 700)


def test_report_date_must_be_first_of_month():
    with pytest.raises(LedgerCheckError):
        report_period(D(2018, 2, 15))
    assert report_period(D(2018, 2, 1)) == (D(2018, 1, 1), D(2018, 1, 31))


def test_csv_round_trip_and_bad_cell(spark):
    # Made-up rows for the test, with a null, a zero, a negative, Cyrillic text and a comma.
    df = spark.createDataFrame([(D(2018, 1, 1), "А", "x,y", Decimal("0"), Decimal("-1.5")),
                                (D(2018, 1, 2), None, ' "q" ', None, Decimal("787848410.29999900"))],
                               "d date, s string, t string, a decimal(23,8), b decimal(23,8)")
    target = tempfile.mkdtemp(prefix="export-")
    export_csv(df, target)
    back = typed_import(spark, target, df.schema)
    assert sorted(map(tuple, back.collect()), key=str) == sorted(map(tuple, df.collect()), key=str)
    bad = tempfile.mkdtemp(prefix="export-")
    export_csv(df.withColumn("a", F.lit("MODIFIED")), bad)
    with pytest.raises(LedgerCheckError):
        typed_import(spark, bad, df.schema)


def test_slice_replacement_is_idempotent_and_clears_empty_days(spark):
    wh = Warehouse(spark, tempfile.mkdtemp(prefix="wh-"), namespace="slice_test")
    day1, day2 = D(2018, 3, 15), D(2018, 3, 16)
    rows = spark.createDataFrame([(day1, 1, Decimal(1), Decimal(1), None, None),
                                  (day2, 2, Decimal(2), Decimal(2), None, None)],
                                 "on_date date, account_rk bigint, credit_amount decimal(23,8), "
                                 "credit_amount_rub decimal(23,8), debet_amount decimal(23,8), "
                                 "debet_amount_rub decimal(23,8)")
    wh.replace_slices(ACCOUNT_TURNOVER, rows, [day1, day2])
    wh.replace_slices(ACCOUNT_TURNOVER, rows, [day1, day2])
    assert wh.table(ACCOUNT_TURNOVER).count() == 2
    wh.replace_slices(ACCOUNT_TURNOVER, rows.where(F.col("on_date") == day2), [day1, day2])
    assert [r.on_date for r in wh.table(ACCOUNT_TURNOVER).collect()] == [day2]


@pytest.mark.parametrize("name", ["approx_active_accounts_per_day", "approx_counterparty_reach",
                                  "approx_posting_amount_quantiles"])
def test_sketches_within_five_percent(spark, name):
    from ledgerwerk.plans import monitoring
    folder = data_dir("sf0.01")
    got = getattr(monitoring, name)(spark, folder).collect()
    con = duck(folder)
    if name == "approx_active_accounts_per_day":
        exact = dict(con.execute("""SELECT oper_date, count(DISTINCT a) FROM (
            SELECT oper_date, credit_account_rk a FROM ft_posting_f UNION ALL
            SELECT oper_date, debet_account_rk FROM ft_posting_f) GROUP BY 1""").fetchall())
        pairs = [(r.active_accounts, exact[r.oper_date]) for r in got]
        assert len(got) == len(exact)
    elif name == "approx_counterparty_reach":
        exact = dict(con.execute("""SELECT a, count(DISTINCT c) FROM (
            SELECT credit_account_rk a, debet_account_rk c FROM ft_posting_f UNION ALL
            SELECT debet_account_rk, credit_account_rk FROM ft_posting_f) GROUP BY 1""").fetchall())
        pairs = [(r.counterparties, exact[r.account_rk]) for r in got]
    else:
        amounts = con.execute("""SELECT date_trunc('month', p.oper_date)::DATE, a.currency_code,
              CAST(p.credit_amount AS DOUBLE) FROM ft_posting_f p JOIN md_account_d a
              ON a.account_rk = p.credit_account_rk AND p.oper_date BETWEEN a.data_actual_date
              AND a.data_actual_end_date WHERE p.credit_amount IS NOT NULL""").fetchall()
        groups = {}
        for m, c, v in amounts:
            groups.setdefault((m, c), []).append(v)
        pairs = []
        for r in got:
            values = sorted(groups[(r.month, r.currency_code)])
            assert r.n == len(values)
            for q, est in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
                k = max(0, -(-int(q * len(values) * 1e9) // int(1e9)) - 1)
                pairs.append((est, values[k]))
    for est, exact in pairs:
        assert abs(est - exact) <= 0.05 * abs(exact) + 1e-9


def test_plans_push_filters_and_avoid_python_and_cartesian(spark):
    from ledgerwerk.plans import checks, marts
    folder = data_dir("sf0.01")
    plan = checks.postings_in_period(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters" in plan and "oper_date" in plan
    turnover = marts.account_turnover_strict(spark, folder)._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" not in turnover and "BatchEvalPython" not in turnover
    assert "ArrowEvalPython" not in turnover


def test_test_data_folder_is_named():
    assert os.path.isdir(data_dir("sf0.001"))


def test_balance_job_stops_on_accounts_without_opening_balance(spark):
    from ledgerwerk.plans import marts
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    with pytest.raises(LedgerCheckError):
        marts.account_balance_range(spark, odd)


def test_idle_days_cost_no_rows_until_balances_are_laid_out(spark):
    """A balance is one span from a movement to the next, also across the months that days are later dealt by."""
    accounts = spark.createDataFrame([(1, "А", D(2017, 1, 1), D(2050, 12, 31))],
                                     "account_rk long, char_type string, data_actual_date date, data_actual_end_date date")
    snapshot = spark.createDataFrame([(D(2017, 12, 31), 1, Decimal("10.00"), Decimal("10.00"))], BALANCE_SCHEMA)
    turnover = spark.createDataFrame([(D(2018, 2, 10), 1, None, None, Decimal("5.00"), Decimal("5.00"))], (
        "on_date date, account_rk long, credit_amount decimal(23,8), credit_amount_rub decimal(23,8), "
        "debet_amount decimal(23,8), debet_amount_rub decimal(23,8)"))
    spans = balance_spans(snapshot, turnover, accounts, D(2017, 12, 31), D(2018, 3, 31))
    assert sorted((r.on_date, r.until, int(r.balance_out)) for r in spans.collect()) == [
        (D(2018, 1, 1), D(2018, 2, 9), 10), (D(2018, 2, 10), D(2018, 3, 31), 15)]
    days = days_by_month(spans).orderBy("on_date").collect()
    assert [r.on_date for r in days] == [D(2018, 1, 1) + dt.timedelta(days=i) for i in range(90)]
    assert [int(r.balance_out_rub) for r in days] == [10] * 40 + [15] * 50


def test_tasks_share_a_month_of_many_accounts(spark):
    """However little space its spans take, a month is laid out by several tasks, and each holds one month."""
    spans = spark.range(2000).selectExpr("DATE'2018-01-01' AS on_date", "DATE'2018-02-28' AS until", "id AS account_rk",
                                         "1.00BD AS balance_out", "1.00BD AS balance_out_rub")
    tasks = days_by_month(spans, 4 * ACCOUNTS_PER_TASK - 1).groupBy(F.spark_partition_id().alias("task")).agg(
        F.count("*").alias("rows"), F.count_distinct(F.month("on_date")).alias("months")).collect()
    assert len(tasks) == 8 and {t.months for t in tasks} == {1}
    assert sum(t.rows for t in tasks) == 2000 * 59 and max(t.rows for t in tasks) < 2000 * 59 / 4


def test_turnover_stored_by_day_is_moved_once(spark):
    """Sums meet every version of their account in the task that stores them, with the rows of a plain join."""
    money = "CAST({} AS DECIMAL(23,8))"
    postings = spark.range(600).selectExpr(
        "date_add(DATE'2018-01-30', CAST(id % 5 AS INT)) AS oper_date", "id % 7 AS credit_account_rk", "id % 11 AS debet_account_rk",
        money.format("id % 3") + " AS credit_amount", money.format("id % 4") + " AS debet_amount")
    accounts = spark.createDataFrame([(i % 6, i % 3 or None) for i in range(9)], "account_rk long, currency_rk long")
    rates = RateCalendar(spark.createDataFrame([(1, D(2018, 1, 1), D(2018, 12, 31), Decimal("2.5"))], (
        "currency_rk long, data_actual_date date, data_actual_end_date date, reduced_cource decimal(14,8)")))
    plain = account_turnover(postings, accounts, rates)
    by_month = account_turnover(postings, accounts, rates, months=[1, 2])
    assert sorted(map(str, by_month.collect())) == sorted(map(str, plain.collect())) and plain.count() > 0
    plan = by_month._jdf.queryExecution().sparkPlan().toString() + by_month._jdf.queryExecution().executedPlan().toString()
    assert "Join" not in plan.replace("BroadcastHashJoin", "")
    months = by_month.groupBy(F.spark_partition_id()).agg(F.count_distinct(F.month("on_date")).alias("n")).collect()
    assert {r.n for r in months} == {1}


def test_many_movements_are_shared_among_more_tasks(spark):
    """The number of movements, not their size in bytes, bounds what a task of the balance job holds."""
    accounts = spark.range(300).selectExpr("id AS account_rk", "'А' AS char_type", "DATE'2017-01-01' AS data_actual_date",
                                           "DATE'2050-12-31' AS data_actual_end_date")
    snapshot = spark.range(300).selectExpr("DATE'2017-12-31' AS on_date", "id AS account_rk", "1.00BD AS balance_out", "1.00BD AS balance_out_rub")
    amount = "CAST(2 AS DECIMAL(23,8)) AS "
    turnover = spark.range(300).selectExpr("DATE'2018-01-05' AS on_date", "id AS account_rk", *[
        amount + c for c in ("credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub")])
    few, many = (balance_spans(snapshot, turnover, accounts, D(2017, 12, 31), D(2018, 1, 31), moves=n)
                 for n in (0, 20 * MOVES_PER_TASK))
    tasks = many.groupBy(F.spark_partition_id().alias("task")).count().collect()
    assert len(tasks) > 15 and sum(t["count"] for t in tasks) == 600
    assert sorted(map(str, many.collect())) == sorted(map(str, few.collect()))


def test_some_days_are_laid_out_alone(spark):
    spans = spark.createDataFrame([(D(2018, 1, 1), D(2018, 2, 9), 1, 10, 10), (D(2018, 2, 10), D(2018, 3, 31), 1, 15, 15), (D(2018, 2, 1), D(2018, 2, 2), 2, 7, 7)],
                                  "on_date date, until date, account_rk long, balance_out int, balance_out_rub int")
    days = [D(2017, 12, 31), D(2018, 2, 1), D(2018, 2, 10)]
    found = on_days(spans, days)
    assert sorted(found.collect()) == sorted(each_day(spans).where(F.col("on_date").isin(days)).collect()) and found.count() == 3
    assert "sequence" not in found._jdf.queryExecution().toString()
