"""Delivered CSV files: reading, loading and closing a month from them, and what late postings change."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from ledgerwerk.plans import landing, marts
from ledgerwerk.schemas import ETL_LOGS, FT_BALANCE_F
from ledgerwerk.sources.landing import LandingArea, csv_folder_lines
from ledgerwerk.sources.warehouse import Warehouse
from tests.conftest import rows_of_spark
from tests.test_stored_state import copy_of


def write(folder, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, text in files.items():
        (folder / name).write_bytes(text.encode())
    return str(folder)


def test_lines_keep_their_numbers_across_splits(spark, tmp_path):
    lines = [f"{i};" + "x" * (i % 50) for i in range(5000)]
    folder = write(tmp_path / "csv", {"a.csv": "\n".join(lines) + "\n", "b.csv": "h;x\r\n1;2\r\n\n3;4"})
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        got = csv_folder_lines(spark, folder).orderBy("file_name", "line_no").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert [(r.line_no, r.line) for r in got if r.file_name == "a.csv"] == list(enumerate(lines, 1))
    assert [r.line for r in got if r.file_name == "b.csv"] == ["h;x\r", "1;2\r", "", "3;4"]


def test_load_skips_files_and_keeps_rows_when_it_fails(spark, tmp_path):
    head = "on_date;account_rk;currency_rk;balance_out\n"
    wh = Warehouse(spark, f"{tmp_path}/wh", "loads")

    def load(name: str, files: dict[str, str]) -> dict:
        area = LandingArea(csv_folder_lines(spark, write(tmp_path / name, files))).materialize()
        return landing.load_table(wh, area, FT_BALANCE_F)

    first = load("one", {
        "ft_balance_f_1.csv": head + "01.02.2018;1;2;3.5\n31.02.2018;9;9;9\n",
        "ft_balance_f_2.csv": head + "2018-02-01;1;2;4\n",
        "ft_balance_f_3.csv": head + "2018-02-01;2;2;4\n",
        "ft_balance_f_4.csv": "on_date;account_rk\n2018-02-01;5\n",
        "ft_balance_f_5.csv": head + "2018-02-01;;2;4\n"})
    assert (first["status"], first["rows_loaded"], first["rows_rejected"], first["files_skipped"]) == ("COMPLETED", 2, 1, 3)
    rows = sorted(r.account_rk for r in wh.table(FT_BALANCE_F).collect())
    assert rows == [1, 2]
    reasons = {r[0] for r in wh.table(ETL_LOGS).where("status = 'FAILED'").select("error_message").collect()}
    assert any("earlier loaded file" in r for r in reasons) and any("missing columns" in r for r in reasons)
    assert load("two", {"ft_balance_f_1.csv": "on_date\n2018-02-01\n"})["status"] == "FAILED"
    broken = wh.table(FT_BALANCE_F).withColumn("account_rk", F.raise_error(F.lit("stopped")).cast("long"))
    with pytest.raises(Exception, match="stopped"):
        wh.replace_all(FT_BALANCE_F, broken)
    assert sorted(r.account_rk for r in wh.table(FT_BALANCE_F).collect()) == rows
    spark.sql(f"DROP TABLE {wh.name(FT_BALANCE_F)}")
    assert sorted(r.account_rk for r in wh.table(FT_BALANCE_F).collect()) == rows


def test_month_closes_from_a_delivered_folder(spark, tmp_path):
    given = copy_of(spark, f"{tmp_path}/given")
    postings = spark.read.parquet(f"{given}/ft_posting_f.parquet")
    known = postings.where("oper_date = '2018-01-10' AND credit_amount > 0").orderBy("credit_account_rk").limit(3).collect()
    chart = spark.read.parquet(f"{given}/md_ledger_account_s.parquet").withColumn(
        "ledger_account_name", F.substring("ledger_account_name", 1, 100))
    columns = ["oper_date", "debet_account_rk", "credit_account_rk", "debet_amount", "credit_amount"]

    def csv(names, rows):
        return "\n".join(["\t".join(names), *("\t".join("" if r[n] is None else str(r[n]) for n in names) for r in rows)])

    folder = write(tmp_path / "delivery", {"ft_posting_f_1.csv": csv(columns, known),
                                           "md_ledger_account_s_1.csv": csv(chart.columns, chart.collect())})
    report = dt.date(2018, 2, 1)
    closed = [sorted(rows_of_spark(landing.close_month_from_folder(spark, given, folder, report)), key=str) for _ in "12"]
    more = copy_of(spark, f"{tmp_path}/more", lambda df: df.unionAll(spark.createDataFrame(known, df.schema)))
    assert closed[0] == closed[1] == sorted(rows_of_spark(marts.form_101_report(spark, more)), key=str)
    assert closed[0] != sorted(rows_of_spark(marts.form_101_report(spark, given)), key=str)
