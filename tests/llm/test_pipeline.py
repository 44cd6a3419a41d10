"""Stages of the corpus pipeline, on small rows made up here."""

from __future__ import annotations

import numpy as np

import corpus_pipeline
from ledgerwerk.llm.near_duplicates import equal_parts

SCHEMA = "doc_id long, text string, source string"


def numbered_words(first, n=100, changed=()):
    return " ".join(f"other{i}" if i in changed else f"w{first + i}" for i in range(n))


def test_near_duplicates_from_80_percent(spark):
    texts = [numbered_words(0), numbered_words(0, changed=(30, 60)), numbered_words(0, changed=(20, 40, 60, 80)),
             numbered_words(500)]
    docs = spark.createDataFrame([(i, t, "s") for i, t in enumerate(texts)], SCHEMA)
    assert {r.doc_id for r in corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()} == {0, 2, 3}


def test_unrelated_long_sets_share_no_part():
    rng = np.random.default_rng(1)
    sets = [np.unique(rng.integers(0, 2**64, 5000, dtype=np.uint64)) for _ in range(20)]
    parts = np.concatenate([np.unique(equal_parts(s, 80)) for s in sets])
    assert len(np.unique(parts)) == len(parts)


def test_null_and_repeated_ids_pass_once(spark):
    rows = [(None, numbered_words(0), "s"), (None, numbered_words(200), None), (None, numbered_words(200, changed=(5,)), "s"),
            (7, numbered_words(400), "s"), (7, numbered_words(400), "s"), (7, numbered_words(400), "s"),
            (7, numbered_words(600), "s"), (8, numbered_words(600), "s")]
    docs = spark.createDataFrame(rows, SCHEMA)
    kept = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.doc_id or 0, r.text.split()[0]) for r in kept) == [(0, "w0"), (0, "w200"), (7, "w400"), (7, "w600")]
    mixed = corpus_pipeline.mix(spark, spark.createDataFrame(rows[:2] + rows[3:5], SCHEMA), "").collect()
    assert sorted(r.text.split()[0] for r in mixed if r.source) == ["w0", "w400", "w400"]
