"""Cleaning, typing and validating landed extracts, and deciding which files load.

Two shapes of the same rules: a long one (one row per cell) for the
cell-level reports, and a wide one (one row per line, one column per mapped
column) for loading a table.  A line is rejected when a date cell is
unreadable; a file is skipped when its header lacks a mapped column, a
remaining line breaks a NOT NULL or length rule, or a key repeats within the
file or with an earlier loading file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwerk.functions.text import is_null_word, parse_amount, parse_date, parse_integer
from ledgerwerk.schemas import DETAIL_BY_NAME, DETAIL_TABLES, TableSpec
from ledgerwerk.sources.landing import LandingArea, trim_text


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, (T.LongType, T.IntegerType)):
        return "integer"
    if isinstance(dtype, T.DecimalType):
        return "amount"
    return "text"


COLUMN_KIND = {c.name: _kind(c.dtype) for s in DETAIL_TABLES for c in s.columns}


def _lit_map(pairs: dict) -> Column:
    return F.create_map(*[x for k, v in pairs.items() for x in (F.lit(k), F.lit(v))])


def _lit_array_map(pairs: dict) -> Column:
    return F.create_map(*[x for k, v in pairs.items()
                          for x in (F.lit(k), F.array(*[F.lit(i) for i in v]).cast("array<string>"))])


NOT_NULL = {s.name: s.not_null for s in DETAIL_TABLES}
LIMITS = {f"{s.name}.{c}": n for s in DETAIL_TABLES for c, n in s.length_limits.items()}


# -- long shape: one row per cell ---------------------------------------------------

def typed_cells(area: LandingArea) -> DataFrame:
    """Every mapped cell of header-passing files: raw, cleaned, kind, typed value, date status.

    Cleaning, parsing and classifying are separate projections so each
    regular expression is evaluated once per cell.
    """
    cells = area.cells().select(
        "file_name", "line_no", "target_table", "column_name", "column_pos", "raw",
        trim_text(F.col("raw")).alias("value"), _lit_map(COLUMN_KIND)[F.col("column_name")].alias("kind"))
    is_date = F.col("kind") == "date"
    parsed = cells.select(
        "*", (is_date & is_null_word(F.col("value"))).alias("_null_word"),
        F.when(is_date & ~is_null_word(F.col("value")), parse_date(F.col("value"))).alias("date_value"),
        F.when(F.col("kind") == "integer", parse_integer(F.col("value")).cast("decimal(38,8)"))
         .when(F.col("kind") == "amount", parse_amount(F.col("value"))).alias("number_value"))
    status = (F.when(~is_date, F.lit(None).cast("string")).when(F.col("_null_word"), F.lit("null"))
              .when(F.col("date_value").isNotNull(), F.lit("ok")).otherwise(F.lit("invalid")))
    return parsed.withColumn("date_status", status).drop("_null_word")


def rejected_lines(cells: DataFrame) -> DataFrame:
    """Lines with an unreadable date, naming the first such column in table order."""
    bad = cells.where(F.col("date_status") == "invalid")
    return (bad.groupBy("file_name", "line_no", "target_table")
            .agg(F.min_by("column_name", "column_pos").alias("column_name"),
                 F.min_by("raw", "column_pos").alias("raw_value"))
            .withColumn("reason", F.lit("unparsable date")))


def constraint_violations(cells: DataFrame) -> DataFrame:
    """NOT NULL and length violations on lines that were not rejected."""
    kept = cells.join(rejected_lines(cells).select("file_name", "line_no"), ["file_name", "line_no"], "left_anti")
    typed_null = (F.when(F.col("kind") == "date", F.col("date_value").isNull())
                  .when(F.col("kind").isin("integer", "amount"), F.col("number_value").isNull())
                  .otherwise(F.col("value").isNull()))
    required = F.coalesce(F.array_contains(_lit_array_map(NOT_NULL)[F.col("target_table")], F.col("column_name")),
                          F.lit(False))
    limit = _lit_map(LIMITS)[F.concat_ws(".", "target_table", "column_name")]
    rule = F.array(F.when(required & typed_null, F.lit("not null")),
                   F.when(limit.isNotNull() & (F.length("value") > limit), F.lit("length")))
    return kept.select("file_name", "line_no", "column_name", F.explode(F.array_compact(rule)).alias("rule"),
                       "value")


# -- wide shape: one row per line of one table -----------------------------------------

def typed_rows(area: LandingArea, spec: TableSpec) -> DataFrame:
    """Lines of a table's header-passing files with cleaned, typed columns and line checks.

    Adds `_rejected` (an unreadable date) and `_violation` (NOT NULL or length).
    """
    names = spec.mapped_columns
    raw = area.table_rows(spec)
    clean = raw.select("file_name", "line_no", *[trim_text(F.col(n)).alias(n) for n in names])
    typed, invalid, violation = [], [], []
    for name in names:
        col = spec.column(name)
        kind = _kind(col.dtype)
        c = F.col(name)
        if kind == "date":
            value = F.when(~is_null_word(c), parse_date(c))
            typed.append(value.alias(name))
            typed.append((~is_null_word(c) & value.isNull()).alias(f"_bad_{name}"))
            invalid.append(F.col(f"_bad_{name}"))
        elif kind == "integer":
            typed.append(parse_integer(c).try_cast(col.dtype).alias(name))
        elif kind == "amount":
            typed.append(parse_amount(c).try_cast(col.dtype).alias(name))
        else:
            typed.append(c.alias(name))
            if col.max_length:
                typed.append(F.coalesce(F.length(c) > col.max_length, F.lit(False)).alias(f"_long_{name}"))
                violation.append(F.col(f"_long_{name}"))
        if not col.nullable:
            violation.append(F.col(name).isNull())
    parsed = clean.select("file_name", "line_no", *typed)
    rejected = F.lit(False)
    for cond in invalid:
        rejected = rejected | cond
    broken = F.lit(False)
    for cond in violation:
        broken = broken | cond
    return parsed.select("file_name", "line_no", *names, rejected.alias("_rejected"),
                         (~rejected & broken).alias("_violation"))


def key_text(spec: TableSpec) -> Column:
    parts = [F.date_format(k, "yyyy-MM-dd") if _kind(spec.column(k).dtype) == "date" else F.col(k).cast("string")
             for k in spec.key]
    return F.concat_ws("|", *parts)


def repeated_keys(area: LandingArea) -> DataFrame:
    """Key values held by two or more kept lines across all files of each keyed table."""
    parts = []
    for spec in DETAIL_TABLES:
        if not spec.key:
            continue
        rows = typed_rows(area, spec).checkpoint(eager=True).where(~F.col("_rejected"))
        for k in spec.key:
            rows = rows.where(F.col(k).isNotNull())
        parts.append(rows.select(F.lit(spec.name).alias("target_table"), key_text(spec).alias("key_text"),
                                 "file_name"))
    allkeys = parts[0]
    for p in parts[1:]:
        allkeys = allkeys.unionByName(p)
    return (allkeys.groupBy("target_table", "key_text")
            .agg(F.count(F.lit(1)).alias("lines"), F.sort_array(F.collect_set("file_name")).alias("files"))
            .where(F.col("lines") >= 2))


def loading_files(area: LandingArea, spec: TableSpec) -> tuple[DataFrame, list[str], dict[str, str]]:
    """Type a table's lines once and decide, in file-name order, which of its files load.

    Returns the kept lines of all files (file_name and the mapped columns), the loading files and the reasons
    for skipping the others.  Only facts about files reach the Spark driver: header verdicts, violation
    counts and the distinct sets of files that share a key.
    """
    checks = area.header_check().where(F.col("target_table") == spec.name) \
        .select("file_name", "ok", "missing_columns").collect()
    rows = typed_rows(area, spec).where(~F.col("_rejected")).checkpoint(eager=True)
    bad = {r[0]: r[1] for r in rows.groupBy("file_name").agg(F.count_if("_violation")).collect()}
    shared: list[list[str]] = []
    within: set[str] = set()
    if spec.key:
        keyed = rows.dropna(subset=list(spec.key))
        per_file = keyed.groupBy("file_name", *spec.key).agg(F.count(F.lit(1)).alias("n"))
        within = {r[0] for r in per_file.where("n > 1").select("file_name").distinct().collect()}
        sets = per_file.groupBy(*spec.key).agg(F.sort_array(F.collect_list("file_name")).alias("files"))
        shared = [r[0] for r in sets.where("size(files) > 1").select("files").distinct().collect()]
    loaded, skipped = [], {}
    for name, ok, missing in sorted(checks, key=lambda r: r["file_name"]):
        if not ok:
            skipped[name] = "missing columns: " + ", ".join(missing or [])
        elif bad.get(name, 0) > 0:
            skipped[name] = f"{bad[name]} lines break NOT NULL or length rules"
        elif name in within:
            skipped[name] = "repeated key within the file"
        elif any(name in files and set(files) & set(loaded) for files in shared):
            skipped[name] = "key repeats a key of an earlier loaded file"
        else:
            loaded.append(name)
    return rows.select("file_name", *spec.mapped_columns), loaded, skipped


__all__ = ["typed_cells", "rejected_lines", "constraint_violations", "typed_rows", "repeated_keys",
           "loading_files", "DETAIL_BY_NAME"]
