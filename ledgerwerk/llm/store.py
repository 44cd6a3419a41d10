"""The input tables of the text operators, and tables that they store on the way."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerwerk.sources.stored import shared_folder, stored

__all__ = ["shared_folder", "stored", "table"]


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")
