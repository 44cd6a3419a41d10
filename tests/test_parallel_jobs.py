"""Several jobs that write to one store at the same time."""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import functions as F

from ledgerwerk.plans import landing
from ledgerwerk.schemas import ACCOUNT_TURNOVER, ETL_LOGS
from ledgerwerk.sources.warehouse import Warehouse
from tests.conftest import data_dir

DAY = dt.date(2018, 1, 1)


def test_eight_jobs_lose_nothing(spark, tmp_path):
    mode = spark.conf.get("spark.sql.sources.partitionOverwriteMode")

    def job(n):
        wh, day = Warehouse(spark, f"{tmp_path}/store", "parallel"), DAY + dt.timedelta(days=n)
        rows = spark.range(n + 1).select(F.lit(day).alias("on_date"), F.col("id").alias("account_rk"))
        written = [wh.replace_slices(ACCOUNT_TURNOVER, rows, [day]) for _ in range(2)]
        ids = [wh.audit().record(f"JOB {n}", dt.datetime.now(), None, "COMPLETED") for _ in range(12)]
        return written, ids + wh.audit().record_all([(f"JOB {n}", dt.datetime.now(), None, "COMPLETED", 1, None)] * (n % 2))

    with ThreadPoolExecutor(8) as pool:
        results = list(pool.map(job, range(8)))
    wh = Warehouse(spark, f"{tmp_path}/store", "parallel")
    assert [w for w, _ in results] == [[n + 1] * 2 for n in range(8)]
    assert {r.log_id for r in wh.table(ETL_LOGS).collect()} == {i for _, ids in results for i in ids}
    assert wh.table(ETL_LOGS).count() == 100
    days = {r[0]: r[1] for r in wh.table(ACCOUNT_TURNOVER).groupBy("on_date").count().collect()}
    assert days == {DAY + dt.timedelta(days=n): n + 1 for n in range(8)}
    assert spark.conf.get("spark.sql.sources.partitionOverwriteMode") == mode


def test_a_reader_keeps_the_rows_it_started_with(spark, tmp_path):
    wh = Warehouse(spark, f"{tmp_path}/store", "readers")
    rows = spark.range(3).select(F.lit(DAY).alias("on_date"), F.col("id").alias("account_rk"))
    wh.replace_slices(ACCOUNT_TURNOVER, rows)
    before = wh.table(ACCOUNT_TURNOVER)
    wh.append(ACCOUNT_TURNOVER, rows)
    assert wh.table(ACCOUNT_TURNOVER).count() == 6
    wh.replace_slices(ACCOUNT_TURNOVER, rows.limit(0), [DAY])
    assert before.count() == 3 and wh.table(ACCOUNT_TURNOVER).count() == 0
