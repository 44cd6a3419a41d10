"""Stored marts, logs and progress: which input they belong to, and what a rerun keeps."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from ledgerwerk.operators.balances import BALANCE_SCHEMA, days_by_month
from ledgerwerk.plans import  marts
from ledgerwerk.schemas import ACCOUNT_BALANCE, ETL_LOGS
from ledgerwerk.sources.landing import split_cells
from ledgerwerk.sources.warehouse import Warehouse
from tests.conftest import data_dir


def copy_of(spark, target: str, postings=lambda df: df) -> str:
    """A copy of the smallest data folder, its postings stored as a folder of part files."""
    source = data_dir("sf0.001")
    os.makedirs(target)
    for name in os.listdir(source):
        if name.startswith(("ft_bal", "md_", "etl_")):
            shutil.copy(f"{source}/{name}", target)
    postings(spark.read.parquet(f"{source}/ft_posting_f.parquet")).repartition(3).write.parquet(
        f"{target}/ft_posting_f.parquet")
    return target


def test_folders_of_one_name_and_changed_inputs(spark, tmp_path):
    full = copy_of(spark, f"{tmp_path}/a/data")
    none = copy_of(spark, f"{tmp_path}/b/data", lambda df: df.limit(0))
    moved = {f: marts.account_balance_range(spark, f).groupBy("account_rk").agg(
        F.count_distinct("balance_out").alias("n")).where("n > 1").count() for f in (full, none)}
    assert moved[full] > 0 and moved[none] == 0
    before = marts.account_balance_range(spark, full).agg(F.sum("balance_out")).first()[0]
    extra = spark.read.parquet(f"{full}/ft_posting_f.parquet").where("credit_amount > 0").limit(1)
    extra.withColumns({c: F.lit(5).cast("decimal(23,8)") for c in ("credit_amount", "debet_amount")}).withColumn(
        "debet_account_rk", F.lit(-1).cast("long")).write.mode("append").parquet(f"{full}/ft_posting_f.parquet")
    assert marts.account_balance_range(spark, full).agg(F.sum("balance_out")).first()[0] != before


def test_one_audit_row_per_report(spark, tmp_path):
    folder = copy_of(spark, f"{tmp_path}/reports")
    marts.form_101_all_months(spark, folder)
    log = Warehouse.for_data(spark, folder).table(ETL_LOGS).where("process_name LIKE 'FILL_F101%'")
    assert log.where("status = 'COMPLETED'").select("process_name").distinct().count() == 6


@pytest.mark.parametrize("d", [";", ",", "\t", "|"])
def test_split_cells(spark, d):
    long = "y" * 100_000
    lines = {f"{d}a{d}b": ["", "a", "b"], f'"x{d}""y"""{d}{d}z': [f'x{d}"y"', "", "z"], "": [""], f"a{d}": ["a", ""],
             f'1{d}"{long}{d}"': ["1", long + d], f'{d}{d}': ["", "", ""]}
    got = spark.createDataFrame([(k,) for k in lines], "line string").select("line", split_cells(F.col("line"), F.lit(d)))
    assert {r[0]: r[1] for r in got.collect()} == lines


def test_balances_take_no_more_digits_than_they_need(spark, tmp_path):
    """Days with two decimals are stored so, beside an opening day with more, and all read as the declared type."""
    wh, days = Warehouse(spark, str(tmp_path)), [dt.date(2017, 12, 31), dt.date(2018, 1, 1)]
    opening = spark.createDataFrame([(days[0], 1, Decimal("7.12345678"), Decimal("7.12"))], BALANCE_SCHEMA)
    spans = spark.createDataFrame([(days[1], days[1], 1, Decimal("-7.12"), Decimal("999999999999999.99")), (days[1], days[1], 2, None, None)],
                                  "on_date date, until date, account_rk long, balance_out decimal(23,8), balance_out_rub decimal(23,8)")
    wh.replace_slices(ACCOUNT_BALANCE, opening, [days[0]])
    wh.replace_slices(ACCOUNT_BALANCE, days_by_month(spans), [days[1]], arranged=True)
    rows = wh.table(ACCOUNT_BALANCE)
    assert dict(rows.dtypes)["balance_out"] == "decimal(23,8)"
    assert sorted(tuple(r) for r in rows.where("balance_out IS NOT NULL").collect()) == [
        (1, Decimal("-7.12"), Decimal("999999999999999.99"), days[1]), (1, Decimal("7.12345678"), Decimal("7.12"), days[0])]
    assert rows.where("balance_out = -7.12").count() == 1 and rows.count() == 3
    stored = {dict(spark.read.parquet(f).dtypes)["balance_out"] for f in rows.inputFiles()}
    assert stored == {"decimal(23,8)", "decimal(17,2)"}


def test_days_of_balances_share_files_and_are_replaced_one_by_one(spark, tmp_path):
    wh, days = Warehouse(spark, str(tmp_path)), [dt.date(2018, 1, d) for d in range(1, 32)]
    spans = spark.range(5000).selectExpr("DATE'2018-01-01' AS on_date", "DATE'2018-01-31' AS until", "id AS account_rk",
                                         "CAST(rand(7) * 1000000 AS DECIMAL(17,2)) AS balance_out", "balance_out AS balance_out_rub")
    wh.replace_slices(ACCOUNT_BALANCE, days_by_month(spans), days, arranged=True)
    files = wh.table(ACCOUNT_BALANCE).inputFiles()
    assert len(files) < 12 and sum(os.path.getsize(f.removeprefix("file://")) for f in files) < 5000 * 31 * 3
    one = wh.table(ACCOUNT_BALANCE).where("on_date = DATE'2018-01-09' AND account_rk < 3")
    wh.replace_slices(ACCOUNT_BALANCE, one)
    wh.replace_slices(ACCOUNT_BALANCE, one.limit(0), [days[0]])
    counts = {r.on_date: r["count"] for r in wh.table(ACCOUNT_BALANCE).groupBy("on_date").count().collect()}
    assert counts == {d: 3 if d.day == 9 else 5000 for d in days[1:]}
