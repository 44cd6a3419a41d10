"""The dataset manifest against a plain recursive tree, on small rows made up here."""

from __future__ import annotations

import hashlib
import random

from pyspark.sql import functions as F

from ledgerwerk.llm import manifest

SCHEMA = "doc_id long, lang string, text string, tree string, key string, digest string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def field(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def plain_tree(leaves):
    """The root, and for each leaf its siblings level by level."""
    level, proofs, members = leaves, [[] for _ in leaves], [[i] for i in range(len(leaves))]
    while len(level) > 1:
        above, held = [], []
        for start in range(0, len(level), 8):
            run = level[start:start + 8]
            for at in range(len(run)):
                for i in members[start + at]:
                    proofs[i] += run[:at] + run[at + 1:]
            above.append(digest("".join(run)))
            held.append(sum(members[start:start + 8], []))
        level, members = above, held
    return level[0], proofs


def check(spark, rows):
    docs = spark.createDataFrame([(*r, "x", "y", "z") for r in rows], SCHEMA)
    got = manifest.dataset_manifest(docs, ["doc_id", "lang", "text"], found={
        "text": F.when(F.col("doc_id") % 3 == 0, F.lower("text")).otherwise(F.col("text"))}).collect()
    subs, want = [], []
    for lang in sorted({r[1] for r in rows}, key=lambda x: b"" if x is None else b"=" + x.encode()):
        own = sorted(((r[0] is not None, r[0] or 0, digest("".join(map(field, r))), r) for r in rows if r[1] == lang),
                     key=lambda x: x[:3])
        top, proofs = plain_tree([x[2] for x in own])
        subs.append(top)
        want.append([(x[3], x[2], p) for x, p in zip(own, proofs)])
    root, upper = plain_tree(subs)
    expected = sorted((r[0] or -1, leaf, top, root, "".join(p + up), r[0] is None or r[0] % 3 != 0 or r[2] in (None, r[2] and r[2].lower()))
                      for top, up, group in zip(subs, upper, want) for r, leaf, p in group)
    assert sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, "".join(s.before + s.after for s in r.witness), r.verified)
                  for r in got) == expected


def test_manifest_equals_a_plain_tree(spark, monkeypatch):
    monkeypatch.setattr(manifest, "LEVELS", 1)
    monkeypatch.setattr(manifest, "BLOCK", 8)
    rng = random.Random(3)
    rows = [(i, rng.choice([None, "", "en", "de", "é"]), rng.choice([None, "", "Text é", "low", "A" * 5000])) for i in range(150)]
    check(spark, rows + [(None, "en", "X"), (5, "en", "twice"), (5, "en", "twice"), (900, "alone", "B")])


def test_small_trees_in_one_block(spark):
    check(spark, [(i, "en", f"T{i}") for i in range(9)])
    check(spark, [(3, None, "Only")])


def test_trees_whose_last_runs_fill_up_together(spark, monkeypatch):
    check(spark, [(i, "en" if i < 64 else "de", f"T{i}") for i in range(64 + 57)])
    monkeypatch.setattr(manifest, "LEVELS", 2)
    monkeypatch.setattr(manifest, "BLOCK", 64)
    check(spark, [(i, "en", f"T{i}") for i in range(130)])


def test_manifest_of_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert manifest.dataset_manifest(docs, ["doc_id", "text"]).count() == 0
