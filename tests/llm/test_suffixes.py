"""Repeated byte strings against a plain search, on small rows made up here."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

from ledgerwerk.llm import suffixes

SCHEMA = "doc_id long, text string, row string, start int"


def plain(texts, length):
    """(bytes, removed, runs, kept) of each text, in the order of the corpus."""
    seen, found = set(), []
    for text in texts:
        data = (text or "").encode()
        gone = [False] * len(data)
        for i in range(len(data) - length + 1):
            if data[i:i + length] in seen:
                gone[i:i + length] = [True] * length
            seen.add(data[i:i + length])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        runs = len(re.findall("x+", "".join("x" if g else " " for g in gone)))
        found.append((len(data), sum(gone), runs, hashlib.sha256(kept).hexdigest()))
    return found


def corpus(rng):
    def babble(n):
        return " ".join(rng.choice(["ab", "cdé", "efg", "h", "ijk lm"]) for _ in range(n))
    line, passage = babble(12), babble(60)
    texts = [None, "", "short", "a" * 300, "a" * 300, "ab" * 200] + [babble(rng.randrange(80)) for _ in range(40)]
    texts += [babble(rng.randrange(9)) + line + babble(rng.randrange(9)) for _ in range(60)]
    texts += [passage[rng.randrange(40):rng.randrange(80, 300)] + babble(4) for _ in range(20)] + [passage] * 15
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize("per_range", [30_000, 40])
def test_repeats_equal_a_plain_search(spark, monkeypatch, per_range):
    monkeypatch.setattr(suffixes, "RANGE_SUFFIXES", per_range)
    monkeypatch.setattr(suffixes, "SAMPLED", 3)
    monkeypatch.setattr(suffixes, "REMEMBERED", 50)
    texts = corpus(random.Random(per_range))
    docs = spark.createDataFrame([(i, t, "x", 1) for i, t in enumerate(texts)], SCHEMA).repartition(5)
    got = suffixes.without_repeated_strings(docs, 30, 10).orderBy("doc_id").collect()
    assert [(r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got] == plain(texts, 30)


def test_pieces_of_long_texts(monkeypatch):
    text = random.Random(1).randbytes(5000)
    whole = suffixes.anchored(text, 30, 10)
    monkeypatch.setattr(suffixes, "PIECE", 700)
    cut = suffixes.anchored(text, 30, 10)
    assert sum(whole[1]) == sum(cut[1]) == 4971
    assert set(whole[2].tolist()) == set(cut[2].tolist())


def test_null_and_repeated_ids(spark):
    rows = [(None, "b" + "xyz" * 20), (7, "xyz" * 20), (7, "xyz" * 20), (8, "c")]
    got = suffixes.without_repeated_strings(spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA), 30, 10).collect()
    want = plain([t for _, t in rows], 30)
    assert sorted(((r.doc_id or 0), r.n_bytes, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == sorted(
        (i or 0, *w) for (i, _), w in zip(rows, want))


def test_an_empty_table(spark):
    assert suffixes.without_repeated_strings(spark.createDataFrame([], SCHEMA)).count() == 0
