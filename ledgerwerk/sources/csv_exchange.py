"""Moving whole tables out to CSV and back.

An export is a file set: `header/` holds the one header line (column names
in table order) and `data/` the rows as comma-separated part files written
by every task in parallel; nulls are empty cells, quotes appear only where a
cell needs them (inner quotes doubled) and white space is kept.  An import
binds columns by the header's names (case-sensitive), reads every cell as
text, checks that each non-empty cell parses as its column's type, and only
then writes, so a bad file never changes the target.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwerk.errors import LedgerCheckError

WRITE_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "header": "false", "nullValue": "",
                 "emptyValue": '""', "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
                 "dateFormat": "yyyy-MM-dd", "encoding": "UTF-8"}
READ_OPTIONS = {"sep": ",", "quote": '"', "escape": '"', "header": "false", "multiLine": "true",
                "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
                "mode": "FAILFAST"}


def _quote(name: str) -> str:
    return '"' + name.replace('"', '""') + '"' if any(ch in name for ch in ',"\n\r') else name


def export_csv(df: DataFrame, target: str) -> None:
    """Write `df` as a CSV file set into the new folder `target`; an existing folder is an error."""
    spark = df.sparkSession
    header = ",".join(_quote(c) for c in df.columns)
    spark.createDataFrame([(header,)], "line string").coalesce(1).write.mode("errorifexists").text(f"{target}/header")
    text = df.select(*[F.col(f.name).cast("string") if isinstance(f.dataType, T.DecimalType) else F.col(f.name)
                       for f in df.schema.fields])
    text.write.mode("errorifexists").options(**WRITE_OPTIONS).csv(f"{target}/data")


def export_lines(spark: SparkSession, target: str) -> DataFrame:
    """Every line of an export, header included."""
    return spark.read.text(f"{target}/header").unionByName(spark.read.text(f"{target}/data")) \
        .withColumnRenamed("value", "line")


def read_header(spark: SparkSession, source: str) -> list[str]:
    line = spark.read.text(f"{source}/header").first()
    if line is None:
        raise LedgerCheckError(f"export at {source} has no header")
    cells = spark.read.options(**READ_OPTIONS).csv(f"{source}/header").first()
    return [c for c in cells] if cells is not None else []


def read_cells(spark: SparkSession, source: str) -> DataFrame:
    """The data cells of an export as text, named by its header."""
    names = read_header(spark, source)
    schema = T.StructType([T.StructField(n, T.StringType()) for n in names])
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(f"{source}/data")


def file_cells(spark: SparkSession, path: str) -> DataFrame:
    """The cells of one CSV file as text, named by its first line; line breaks may be LF or CR LF."""
    return spark.read.options(**{**READ_OPTIONS, "header": "true"}).csv(path)


def typed_file(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """One CSV file's rows in `schema`; raises if a column is unknown or any cell fails to parse.

    Empty cells, and columns that the file lacks, are null.
    """
    cells = file_cells(spark, path)
    cells = cells.select(*[F.nullif(F.col(f"`{c}`"), F.lit("")).alias(c) for c in cells.columns],
                         *[F.lit(None).cast("string").alias(c) for c in schema.fieldNames() if c not in cells.columns])
    return typed_cells(cells, schema)


def typed_import(spark: SparkSession, source: str, schema: T.StructType) -> DataFrame:
    """An export's cells bound by name and cast to `schema`; raises if any cell fails to parse."""
    return typed_cells(read_cells(spark, source), schema)


def typed_cells(cells: DataFrame, schema: T.StructType) -> DataFrame:
    """Cells bound by name and cast to `schema`; raises if any cell fails to parse.

    Only a few offending cells ever reach the Spark driver; the error's `violations` has
    every one, with the row it stands in.
    """
    header = cells.columns
    missing = [f.name for f in schema.fields if f.name not in header]
    extra = [n for n in header if n not in schema.fieldNames()]
    if missing or extra:
        raise LedgerCheckError(f"header does not match the table: missing {missing}, unknown {extra}")
    typed = cells.select(*[F.when(F.col(f.name) != "", F.col(f.name)).try_cast(f.dataType).alias(f.name)
                           if not isinstance(f.dataType, T.StringType) else F.col(f.name).alias(f.name)
                           for f in schema.fields],
                         *[F.col(f.name).alias(f"_raw_{i}") for i, f in enumerate(schema.fields)])
    bad = [F.when((F.col(f"_raw_{i}") != "") & F.col(f.name).isNull(),
                  F.concat(F.lit(f.name + "="), F.col(f"_raw_{i}")))
           for i, f in enumerate(schema.fields) if not isinstance(f.dataType, T.StringType)]
    if bad:
        row = F.struct(*[F.col(f"_raw_{i}").alias(f.name) for i, f in enumerate(schema.fields)])
        problems = typed.select(F.explode(F.array_compact(F.array(*bad))).alias("cell"), row.alias("row"))
        examples = problems.select("cell").limit(5).collect()
        if examples:
            raise LedgerCheckError("cells do not parse for their columns", [e[0] for e in examples], problems)
    return typed.select(*schema.fieldNames())
