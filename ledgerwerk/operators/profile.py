"""Profiles of stored tables against their declarations."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwerk.schemas import TableSpec


def _text(value: Column, dtype: T.DataType) -> Column:
    """A value as text: full timestamps, and numbers in plain digits without trailing decimal zeros."""
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss.SSSSSS")
    if isinstance(dtype, T.DecimalType):
        return F.regexp_replace(F.regexp_replace(value.cast("string"), r"(\.\d*?)0+$", "$1"), r"\.$", "")
    return value.cast("string")


def declared_types(table: DataFrame, spec: TableSpec) -> DataFrame:
    """One row per column: its range, nulls and distinct values, and the cells that break NOT NULL or the length limit.

    One pass over the table.  Distinct values are estimated to about one percent.  Values count as stored, without
    cleaning.
    """
    facts = {"row_count": lambda c, t: F.count(F.lit(1)), "nulls": lambda c, t: F.count_if(c.isNull()),
             "distinct_values": lambda c, t: F.hll_sketch_estimate(F.hll_sketch_agg(c.cast("string"), 14)),
             "lowest": lambda c, t: _text(F.min(c), t), "highest": lambda c, t: _text(F.max(c), t),
             "longest": lambda c, t: F.max(F.length(c)) if isinstance(t, T.StringType) else F.lit(None)}
    columns = {f.name: f.dataType for f in table.schema}
    limits = {**dict.fromkeys(columns), **spec.length_limits}
    found = table.agg(*[F.struct(
        F.lit(name).alias("column_name"),
        *[make(F.col(name), dtype).cast("string" if fact in ("lowest", "highest") else "long").alias(fact)
          for fact, make in facts.items()],
        F.count_if(F.col(name).isNull() & F.lit(name in spec.not_null)).alias("null_violations"),
        (F.count_if(F.length(name) > limits[name]) if limits[name] else F.lit(0)).cast("long").alias("length_violations"),
    ).alias(f"_{i}") for i, (name, dtype) in enumerate(columns.items())])
    return found.select(F.lit(spec.name).alias("table_name"), F.inline(F.array(*found.columns)))
