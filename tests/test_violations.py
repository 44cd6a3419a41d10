"""Checks that stop a job store every offending row, not only the few that the error names."""

from __future__ import annotations

import dataclasses
import json
import tempfile

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerwerk.errors import LedgerCheckError, fail_if_any
from ledgerwerk.schemas import VIOLATIONS
from ledgerwerk.sources.warehouse import Run, Warehouse


@pytest.fixture()
def warehouse(spark):
    folder = tempfile.mkdtemp(prefix="violations-")
    return Warehouse(spark, folder, namespace="violations_" + folder[-8:])


def test_jobs_within_jobs_store_their_violations_once(spark, warehouse):
    bad = spark.range(40).withColumn("note", F.lit(None).cast("string"))
    with pytest.raises(LedgerCheckError) as caught, Run(warehouse, "outer"), Run(warehouse, "inner"):
        fail_if_any(bad, "numbers are not allowed")
    assert len(caught.value.examples) == 5
    kept = warehouse.table(VIOLATIONS).collect()
    assert {r.process_name for r in kept} == {"inner"} and len(kept) == 40
    assert sorted(json.loads(r.violation)["id"] for r in kept) == list(range(40))
    assert all(json.loads(r.violation)["note"] is None for r in kept)
