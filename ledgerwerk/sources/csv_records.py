"""CSV files whose quoted cells hold line breaks, so that one record may span many lines.

Whether a line starts inside a quoted cell depends on all lines before it.  Each line therefore says how it
ends in either case; these answers are combined within each piece of a file, and then over the pieces.  A
large file is shared among tasks, and how it is divided makes no difference.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwerk.sources.landing import BOM, csv_folder_pieces

# The inside of a quoted cell, in which two quotes stand for one, and any number of whole cells with their commas.
_QUOTED = '[^"]*+(?:""[^"]*+)*+'
_CELLS = f'(?:(?:"{_QUOTED}"[^,]*+|[^",][^,]*+)?+,)*+'
_OPENS = f'{_CELLS}"{_QUOTED}'
_CELL = f',(?:"({_QUOTED})(?:"([^,]*+)|\\z)|([^,]*+))'


def _combined(rows: DataFrame, by) -> DataFrame:
    """For each row, what it and the rows before it do to the state: `known` fixes it, later `turns` reverse it."""
    rows = rows.withColumn("turns", F.sum("turn").over(by))
    return rows.withColumn("known", F.last(F.when(F.col("fixed").isNotNull(), F.struct("fixed", "turns")), True).over(by))


def _state(start: Column) -> Column:
    """1 inside a quoted cell, else 0, after a row of `_combined`."""
    fixed = F.col("known.fixed") + F.col("turns") - F.col("known.turns")
    return F.coalesce(fixed, start + F.col("turns")) % 2


def records(pieces: DataFrame) -> DataFrame:
    """(file_name, first_line, cells) of each record in `pieces` (file_name, piece, line_no, line) of comma-separated files.

    A quote opens a quoted cell only at the cell's start.  Within it, commas and line breaks are text; text after
    its end belongs to the cell.  A quote that is never closed runs to the end of its file.
    """
    by_line, by_piece = (Window.partitionBy("file_name", "piece").orderBy("line_no"), Window.partitionBy("file_name").orderBy("piece"))
    line = F.when(F.col("line_no") == 1, F.regexp_replace("line", f"^{BOM}", "")).otherwise(F.col("line"))
    opens = F.col("line").rlike(f"^{_OPENS}\\z").cast("int")
    stays = F.col("line").rlike(f'^{_QUOTED}(?:"[^,]*+,{_OPENS})?+\\z').cast("int")
    lines = _combined(pieces.withColumn("line", line).withColumn("opens", opens).withColumn("stays", stays).select(
        "file_name", "piece", "line_no", "line", F.when(F.col("opens") == F.col("stays"), F.col("opens")).alias("fixed"),
        (F.col("opens") > F.col("stays")).cast("int").alias("turn")), by_line)
    ends = lines.groupBy("file_name", "piece").agg(F.max_by(F.struct("known", "turns"), "line_no").alias("end")).select(
        "file_name", "piece", "end.*").select("file_name", "piece", F.when(F.col("known").isNotNull(), _state(F.lit(0))).alias("fixed"),
                                              F.when(F.col("known").isNull(), F.col("turns") % 2).otherwise(0).alias("turn"))
    states = _combined(ends, by_piece).withColumn("after", _state(F.lit(0)))
    starts = states.select("file_name", "piece", F.coalesce(F.lag("after").over(by_piece), F.lit(0)).alias("start"))
    lines = lines.join(starts, ["file_name", "piece"]).withColumn("after", _state(F.col("start")))
    lines = lines.withColumn("inside", F.coalesce(F.lag("after").over(by_line), F.col("start"))).withColumn(
        "first_line", F.last(F.when(F.col("inside") == 0, F.col("line_no")), True).over(by_line))
    last = lines.groupBy("file_name", "piece").agg(F.max("first_line").alias("last"))
    earlier = last.select("file_name", "piece", F.last("last", True).over(
        by_piece.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"))
    texts = lines.join(earlier, ["file_name", "piece"]).groupBy(
        "file_name", F.coalesce("first_line", "earlier").alias("first_line")).agg(
        F.array_sort(F.collect_list(F.struct("line_no", "line"))).alias("lines"))
    record = F.concat(F.lit(","), F.array_join(F.col("lines.line"), "\n"))
    parts = [F.regexp_extract_all("record", F.lit(_CELL), F.lit(i)) for i in (1, 2, 3)]
    return texts.select("file_name", "first_line", record.alias("record")).select(
        "file_name", "first_line", F.transform(F.arrays_zip(*[p.alias(n) for p, n in zip(parts, "abc")]), lambda c: F.concat(
            F.replace(c["a"], F.lit('""'), F.lit('"')), c["b"], c["c"])).alias("cells"))


def read_csv_records(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """The records of every CSV file in `folder`, each with its header in the first record, as columns of `schema`.

    Adds file_name and first_line, the line on which a record starts.  Empty cells are null, and so are those of columns
    that a header lacks.
    """
    found = records(csv_folder_pieces(spark, folder))
    headers = found.where("first_line = 1").select("file_name", F.col("cells").alias("header"))

    def cell(name: str, dtype: T.DataType) -> Column:
        at = F.array_position("header", name).cast("int")
        return F.nullif(F.when(at > 0, F.try_element_at("cells", at)), F.lit("")).cast(dtype).alias(name)

    return found.where("first_line > 1").join(headers, "file_name").select(
        "file_name", "first_line", *[cell(f.name, f.dataType) for f in schema])
