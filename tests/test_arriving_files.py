"""Jobs that run again after new files have landed."""

from __future__ import annotations

import datetime as dt
import os
import shutil
from decimal import Decimal

from pyspark.sql import functions as F

from ledgerwerk.operators.rates import RateCalendar
from ledgerwerk.operators.turnover import TURNOVER_COLUMNS, account_turnover
from ledgerwerk.plans import landing
from ledgerwerk.schemas import ETL_LOGS
from ledgerwerk.sources import landing as landed
from ledgerwerk.sources.tables import DetailLayer
from ledgerwerk.sources.warehouse import Warehouse
from ledgerwerk.plans.marts import account_turnover_strict
from tests.conftest import data_dir, rows_of_spark


def folder_of(tmp_path, *growing: str) -> str:
    """A copy of the smallest tables in which the `growing` ones are folders that take more files."""
    folder = f"{tmp_path}/tables"
    shutil.copytree(data_dir("sf0.001"), folder, copy_function=shutil.copyfile)
    os.chmod(folder, 0o755)
    for name in growing:
        os.rename(f"{folder}/{name}.parquet", f"{tmp_path}/{name}")
        os.mkdir(f"{folder}/{name}.parquet")
        os.rename(f"{tmp_path}/{name}", f"{folder}/{name}.parquet/first.parquet")
    return folder


def test_turnover_follows_appended_files(spark, tmp_path):
    folder = folder_of(tmp_path, "landing_lines")
    first = rows_of_spark(landing.turnover_after_increment(spark, folder))
    lines = spark.read.parquet(f"{folder}/landing_lines.parquet")
    account = DetailLayer(spark, folder).accounts.where("currency_code = 643 OR currency_code = '643'").first().account_rk
    # Made up for this test: one more delivery with two postings, of which one goes back to an earlier day.
    cells = ["oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount",
             f"15-01-2018;{account};{account};10.5;10.5", f"05-05-2031;{account};{account};7;8"]
    new = spark.createDataFrame([("ft_posting_f_zz.csv", i + 1, c) for i, c in enumerate(cells)], "file_name string, line_no int, line string")
    new.select(*[F.col(c).cast(lines.schema[c].dataType) if c in new.columns else F.lit(None).cast(lines.schema[c].dataType).alias(c)
                 for c in lines.columns]).coalesce(1).write.mode("append").parquet(f"{folder}/landing_lines.parquet")

    second = landing.turnover_after_increment(spark, folder)
    added = second.where((F.col("on_date") == F.lit(dt.date(2031, 5, 5))) & (F.col("account_rk") == account)).collect()
    assert {(r.credit_amount, r.debet_amount) for r in added} == {(Decimal(7), Decimal(8))}
    d = DetailLayer(spark, folder)
    whole = account_turnover(landing.incremental_posting_load(spark, folder), d.accounts, RateCalendar(d.rates))
    rows = sorted(map(str, rows_of_spark(second)))
    assert rows == sorted(map(str, rows_of_spark(whole.select(*TURNOVER_COLUMNS)))) and len(rows) > len(first)
    log = Warehouse.for_data(spark, folder).table(ETL_LOGS).where("process_name = 'TURNOVER_AFTER_INCREMENT'")
    landing.turnover_after_increment(spark, folder)
    assert log.count() == 2


def test_many_small_files_are_parsed_by_several_tasks_and_logged_together(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(landed, "LINES_PER_TASK", 10)
    # Made up for this test: twelve deliveries of eight postings, and two without a needed column.
    header, row = "oper_date;credit_account_rk;debet_account_rk;credit_amount;debet_amount", "15-01-2018;1;2;10.5;10.5"
    files = {f"ft_posting_f_{i:02}.csv": [header] + [row] * 8 for i in range(12)} | {f"ft_posting_f_x{i}.csv": ["oper_date", "15-01-2018"] for i in (1, 2)}
    lines = spark.createDataFrame([(name, n + 1, line) for name, own in files.items() for n, line in enumerate(own)],
                                  "file_name string, line_no long, line string").coalesce(1)
    wh, area = Warehouse(spark, f"{tmp_path}/store", "many_files"), landed.LandingArea(lines).materialize()
    assert area.rows().groupBy(F.spark_partition_id()).count().count() > 3 and area.rows().count() == 96
    landing.append_posting_files(wh, area)
    log = wh.table(ETL_LOGS)
    assert {r.status: r["count"] for r in log.groupBy("status").count().collect()} == {"COMPLETED": 12, "FAILED": 2}
    assert len(wh._paths(f"{wh.folder(ETL_LOGS)}/write=*")) == 2
