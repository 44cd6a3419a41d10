"""CSV records that span lines, against Python's reader, on files made up here."""

from __future__ import annotations

import csv
import io
import random
import re

import pytest
from pyspark.sql import types as T

from ledgerwerk.sources.csv_records import read_csv_records, records
from ledgerwerk.sources.landing import csv_folder_pieces

CELLS = ["", "plain", "a,b", "two\nlines", "\n\n", 'say "so"', '"', '""\n"', 'in "the middle', "line,\nbreak\n", "tail\r"]


def write(path, rng, rows, end=""):
    lines = io.StringIO()
    csv.writer(lines, lineterminator="\n").writerows([["x", "y", "z"]] + [rng.choices(CELLS, k=3) for _ in range(rows)])
    path.write_text(lines.getvalue() + end, newline="")


def plain_records(path):
    found, first = [], 1
    reader = csv.reader(re.findall("[^\n]*\n|[^\n]+$", path.read_bytes().decode()))
    for cells in reader:
        found.append((path.name, first, cells))
        first = reader.line_num + 1
    return found


@pytest.mark.parametrize("piece", ["64", "1000000"])
def test_records_equal_pythons_reader(spark, tmp_path, piece):
    rng = random.Random(5)
    write(tmp_path / "many.csv", rng, 150)
    write(tmp_path / "stray.csv", rng, 3, 'stray"quote,b"c,"closed"late,"d"\n"a"b"c,1,2\n')
    write(tmp_path / "unclosed.csv", rng, 20, 'x,"open, to the\nend ""of""\nthe file')
    files = sorted(tmp_path.iterdir())
    before = {k: spark.conf.get(k) for k in ("spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes")}
    try:
        spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
        spark.conf.set("spark.sql.files.openCostInBytes", "0")
        pieces = csv_folder_pieces(spark, str(tmp_path))
        assert (pieces.select("piece").distinct().count() > 20) == (piece == "64")
        got = records(pieces).collect()
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    want = [(f.name, cells) for f in files for cells in [c for _, _, c in plain_records(f)]]
    assert [(r.file_name, r.cells) for r in sorted(got)] == want
    starts = {(r.file_name, r.first_line) for r in got}
    assert starts == {(n, first) for f in files for n, first, _ in plain_records(f)}


def test_typed_records(spark, tmp_path):
    (tmp_path / "a.csv").write_text('n,text\n1,"x\ny"\n,""\n')
    (tmp_path / "b.csv").write_text("text,other\nz,1\n")
    schema = T.StructType([T.StructField("n", T.LongType()), T.StructField("text", T.StringType())])
    got = sorted(read_csv_records(spark, str(tmp_path), schema).collect(), key=lambda r: r[:2])
    assert got == [("a.csv", 2, 1, "x\ny"), ("a.csv", 4, None, None), ("b.csv", 2, None, "z")]
