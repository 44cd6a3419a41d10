"""Read the detail layer from a folder of Parquet tables (one `<name>.parquet` each)."""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of the folder; Catalyst prunes columns and pushes filters to the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


@dataclass
class DetailLayer:
    """Lazily opened detail tables of one folder; tables in `loaded` take the place of the folder's."""

    spark: SparkSession
    data_dir: str
    loaded: dict[str, DataFrame] = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        return self.loaded[name] if name in self.loaded else read_table(self.spark, self.data_dir, name)

    @property
    def postings(self) -> DataFrame:
        return self.table("ft_posting_f")

    @property
    def balances(self) -> DataFrame:
        return self.table("ft_balance_f")

    @property
    def accounts(self) -> DataFrame:
        return self.table("md_account_d")

    @property
    def rates(self) -> DataFrame:
        return self.table("md_exchange_rate_d")

    @property
    def currencies(self) -> DataFrame:
        return self.table("md_currency_d")

    @property
    def ledger(self) -> DataFrame:
        return self.table("md_ledger_account_s")

    @property
    def audit_log(self) -> DataFrame:
        return self.table("etl_logs")

    @property
    def landing(self) -> DataFrame:
        return self.table("landing_lines")
