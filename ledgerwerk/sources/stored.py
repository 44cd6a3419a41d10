"""Tables that a job writes once to the cluster's shared folder and reads again."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from ledgerwerk.session import checkpoint_dir


def shared_folder(spark: SparkSession, purpose: str) -> str:
    """A new folder name under the session's checkpoint folder, which every executor reaches."""
    base = checkpoint_dir(spark)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
    return f"{base.rstrip('/')}/{purpose}-{uuid.uuid4().hex}"


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """Write `df` as Parquet to the shared folder and read it back.

    Later reads neither repeat the work nor depend on the executors that did it.
    """
    path = shared_folder(df.sparkSession, purpose)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
