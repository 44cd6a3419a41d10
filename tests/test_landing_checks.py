"""The checks of landed files against a plain parser."""

from __future__ import annotations

import csv
from collections import Counter, defaultdict

import pytest

from ledgerwerk.plans import landing
from ledgerwerk.schemas import DETAIL_TABLES
from tests.conftest import data_dir

SPECS = {s.name: s for s in DETAIL_TABLES}


@pytest.fixture(scope="module")
def files(spark):
    """Per landed file: its table, its header and its lines' cells by column name."""
    lines = defaultdict(dict)
    for r in spark.read.parquet(f"{data_dir('sf0.001')}/landing_lines.parquet").collect():
        lines[r.file_name][r.line_no] = r.line.removesuffix("\r")
    found = {}
    for name, own in lines.items():
        head = own.pop(1).removeprefix("﻿")
        delimiter = ";" if ";" in head else max(",\t|", key=head.count)
        header = next(csv.reader([head], delimiter=delimiter))
        table = next(s for s in SPECS if name.startswith(s))
        found[name] = table, header, {n: dict(zip(header, next(csv.reader([line], delimiter=delimiter), []))) for n, line in own.items()}
    return found


def passing(files):
    return {n: f for n, f in files.items() if set(SPECS[f[0]].mapped_columns) <= set(f[1])}


def test_headers(spark, files):
    got = {r.file_name: (r.target_table, set(r.missing_columns), set(r.extra_columns), r.ok)
           for r in landing.csv_header_check(spark, data_dir("sf0.001")).collect()}
    columns = {t: set(s.mapped_columns) for t, s in SPECS.items()}
    assert got == {n: (t, columns[t] - set(h), set(h) - columns[t], columns[t] <= set(h)) for n, (t, h, _) in files.items()}


def test_clean_cells(spark, files):
    got = {r[:3]: r.value for r in landing.normalize_text(spark, data_dir("sf0.001")).collect()}
    assert got == {(name, n, c): (cells.get(c) or "").strip() or None for name, (table, _, lines) in passing(files).items()
                   for n, cells in lines.items() for c in SPECS[table].mapped_columns}


def test_not_null_length_and_keys(spark, files):
    folder = data_dir("sf0.001")
    texts = {r[:3]: r.value for r in landing.normalize_text(spark, folder).collect()}
    dates = {r[:3]: r.value for r in landing.normalize_dates(spark, folder).collect()}
    numbers = {r[:3]: r.value for r in landing.coerce_numbers(spark, folder).collect()}
    rejected = {(r.file_name, r.line_no) for r in landing.reject_bad_rows(spark, folder).collect()}
    typed = {**texts, **dates, **numbers}
    broken, keys, holders = Counter(), Counter(), defaultdict(set)
    for name, (table, _, lines) in passing(files).items():
        spec = SPECS[table]
        for n in lines:
            if (name, n) in rejected:
                continue
            row = {c: typed[name, n, c] for c in spec.mapped_columns}
            broken.update((name, n, c, "not null") for c in row if c in spec.not_null and row[c] is None)
            broken.update((name, n, c, "length") for c, most in spec.length_limits.items() if c in row and len(texts[name, n, c] or "") > most)
            if spec.key and all(row[k] is not None for k in spec.key):
                key = table, "|".join(str(int(row[k]) if (name, n, k) in numbers else row[k]) for k in spec.key)
                keys[key] += 1
                holders[key].add(name)
    assert Counter(r[:4] for r in landing.check_not_null_and_length(spark, folder).collect()) == broken
    repeated = {(r.target_table, r.key_text): (r.lines, set(r.files)) for r in landing.check_primary_key(spark, folder).collect()}
    assert repeated == {k: (n, holders[k]) for k, n in keys.items() if n > 1}
