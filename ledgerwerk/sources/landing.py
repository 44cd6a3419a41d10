"""The landing area: raw CSV extract lines, one row per physical line.

Landed files arrive as (file_name, line_no, line).  Everything here is a
column expression over that table, so a landing area of any size is parsed
in parallel: the header line of each file gives its target table, delimiter
and column names; data lines are split with one regular expression per
delimiter and bound to names by the file's own header.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwerk.schemas import DETAIL_TABLES, TableSpec

BOM = "﻿"
DELIMITERS = (";", ",", "\t", "|")


def csv_folder_lines(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every file in `folder` as landed lines: file_name, line_no (from 1) and line."""
    return csv_folder_pieces(spark, folder).drop("piece")


def csv_folder_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """The same lines with `piece`, where in its file the piece starts that was read together.

    Files may be split over many tasks.  Lines are numbered within each split as they are read, and the
    line counts of a file's earlier splits are added.
    """
    read = spark.read.option("lineSep", "\n").text(folder).select(
        F.col("_metadata.file_name").alias("file_name"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("at"), F.col("value").alias("line")).checkpoint(eager=True)
    earlier = Window.partitionBy("file_name").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = read.groupBy("file_name", "split").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    splits = splits.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0))).drop("lines")
    return read.join(splits, ["file_name", "split"]).select(
        "file_name", F.col("split").alias("piece"), (F.col("at") - F.col("first") + F.col("before") + 1).alias("line_no"), "line")


def mapped_columns(spec: TableSpec) -> list[str]:
    """Columns an extract of the table must carry (the postings load time is not landed)."""
    return spec.mapped_columns


def _table_map(values) -> Column:
    return F.create_map(*[x for spec in DETAIL_TABLES for x in (F.lit(spec.name), values(spec))])


def target_table(file_name: Column) -> Column:
    """The detail table a file name starts with (null when none)."""
    expr = F.lit(None).cast("string")
    for spec in DETAIL_TABLES:
        expr = F.when(file_name.startswith(spec.name), F.lit(spec.name)).otherwise(expr)
    return expr


def clean_line(line: Column, line_no: Column) -> Column:
    """Drop a leading byte-order mark on line 1 and one trailing carriage return."""
    no_bom = F.when(line_no == 1, F.regexp_replace(line, "^" + BOM, "")).otherwise(line)
    return F.regexp_replace(no_bom, "\r$", "")


def detect_delimiter(header: Column) -> Column:
    """';' if present; else the most frequent of ',', tab, '|' outside double quotes (',' if none)."""
    bare = F.regexp_replace(header, '"[^"]*"', "")

    def count(ch: str) -> Column:
        return F.length(bare) - F.length(F.replace(bare, F.lit(ch), F.lit("")))

    comma, tab, pipe = count(","), count("\t"), count("|")
    return (F.when(F.instr(header, ";") > 0, F.lit(";"))
            .when((tab > comma) & (tab >= pipe), F.lit("\t"))
            .when((pipe > comma) & (pipe > tab), F.lit("|"))
            .otherwise(F.lit(",")))


def _cell_pattern(delim: str) -> str:
    d = "\\t" if delim == "\t" else "\\" + delim
    return f'{d}(?:"([^"]*+(?:""[^"]*+)*+)"(?={d}|$)|([^{d}]*+))'


def split_cells(line: Column, delimiter: Column) -> Column:
    """Split a line into cells; quoted cells may hold the delimiter, '""' stands for '"'.

    Each cell is matched with the delimiter before it, and the first gets one too, so that
    no match is empty and an empty first cell counts.
    """
    def cells(delim: str) -> Column:
        pat, started = F.lit(_cell_pattern(delim)), F.concat(F.lit(delim), line)
        quoted = F.regexp_extract_all(started, pat, 1)
        plain = F.regexp_extract_all(started, pat, 2)
        return F.zip_with(quoted, plain, lambda q, p: F.concat(F.replace(q, F.lit('""'), F.lit('"')), p))

    expr = cells(",")
    for delim in (";", "\t", "|"):
        expr = F.when(delimiter == delim, cells(delim)).otherwise(expr)
    return expr


def trim_text(value: Column) -> Column:
    """Strip any Unicode white space at both ends; empty becomes null."""
    stripped = F.regexp_replace(value, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")
    return F.when(F.length(stripped) > 0, stripped)


def _cell(name: Column) -> Column:
    """The cell under header `name`; null when the header lacks it or the line is short."""
    pos = F.array_position(F.col("header"), name).cast("int")
    return F.when(pos > 0, F.try_element_at(F.col("cells"), pos))


#: Splitting a line costs far more than reading it, so a task gets about so many lines, not so many bytes.
LINES_PER_TASK = 20_000


class LandingArea:
    """Parsed view of a landing_lines table."""

    def __init__(self, lines: DataFrame):
        self.lines = lines.select("file_name", "line_no", "line")
        self._checked: DataFrame | None = None
        self._rows: DataFrame | None = None

    def materialize(self) -> "LandingArea":
        """Parse once: checkpoint the header verdicts and the split lines.

        Jobs that read the landing area several times (one pass per table or
        per check) then start from the stored cells instead of re-parsing.
        """
        self._checked = self.header_check().checkpoint(eager=True)
        lines = self._checked.agg(F.sum("data_lines")).first()[0] or 0
        self._rows = self._parse(self._checked, lines // LINES_PER_TASK + 1).checkpoint(eager=True)
        return self

    def files(self) -> DataFrame:
        """Per file: target table, BOM, delimiter, header cells and data-line count."""
        head = self.lines.where(F.col("line_no") == 1).select(
            "file_name", F.col("line").startswith(BOM).alias("has_bom"),
            clean_line(F.col("line"), F.col("line_no")).alias("_header"))
        head = head.withColumn("delimiter", detect_delimiter(F.col("_header")))
        head = head.withColumn("header", split_cells(F.col("_header"), F.col("delimiter"))).drop("_header")
        counts = self.lines.groupBy("file_name").agg(F.count_if(F.col("line_no") > 1).alias("data_lines"))
        return (counts.join(head, "file_name", "left")
                .withColumn("target_table", target_table(F.col("file_name"))))

    def header_check(self) -> DataFrame:
        """Per file: mapped columns missing from the header, unmapped extras, ok."""
        if self._checked is not None:
            return self._checked
        mapped = _table_map(lambda s: F.array(*[F.lit(c) for c in mapped_columns(s)]))
        f = self.files().withColumn("_mapped", mapped[F.col("target_table")])
        header = F.coalesce(F.col("header"), F.array().cast("array<string>"))
        missing = F.filter(F.col("_mapped"), lambda c: ~F.array_contains(header, c))
        extra = F.filter(header, lambda c: ~F.coalesce(F.array_contains(F.col("_mapped"), c), F.lit(False)))
        return f.select("file_name", "target_table", "delimiter", "data_lines", "header",
                        missing.alias("missing_columns"), extra.alias("extra_columns"),
                        (F.col("_mapped").isNotNull() & (F.size(missing) == 0)).alias("ok"))

    def rows(self, only_ok: bool = True) -> DataFrame:
        """Data lines of (header-passing) files with their cells: file_name, line_no, target_table,
        header, cells."""
        rows = self._rows if self._rows is not None else self._parse(self.header_check())
        return rows.where("ok") if only_ok else rows

    def _parse(self, checked: DataFrame, tasks: int = 1) -> DataFrame:
        files = checked.select("file_name", "target_table", "delimiter", "header", "ok")
        data = self.lines.where(F.col("line_no") > 1)
        if tasks > 1:
            data = data.repartition(tasks, "file_name", "line_no")
        joined = data.join(F.broadcast(files), "file_name")
        return joined.select("file_name", "line_no", "target_table", "header", "ok",
                             split_cells(clean_line(F.col("line"), F.col("line_no")), F.col("delimiter"))
                             .alias("cells"))

    def cells(self, columns_of=mapped_columns, only_ok: bool = True) -> DataFrame:
        """One row per (file, line, mapped column): the raw cell bound by header name."""
        names = _table_map(lambda s: F.array(*[F.lit(c) for c in columns_of(s)]))
        rows = self.rows(only_ok).withColumn("_names", names[F.col("target_table")])
        pairs = F.transform(F.col("_names"), lambda n, i: F.struct(
            n.alias("column_name"), i.alias("column_pos"), _cell(n).alias("raw")))
        return rows.select("file_name", "line_no", "target_table", F.inline(pairs))

    def table_rows(self, spec: TableSpec, only_ok: bool = True) -> DataFrame:
        """Raw text cells of one table's files, one column per mapped name."""
        rows = self.rows(only_ok).where(F.col("target_table") == spec.name)
        return rows.select("file_name", "line_no", *[
            _cell(F.lit(c)).alias(c) for c in mapped_columns(spec)])
