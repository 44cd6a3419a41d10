"""Similarity joins, neighbour search and components against exhaustive versions, on rows made up here."""

from __future__ import annotations

import random

import numpy as np
import pytest

from ledgerwerk.llm import near_duplicates, neighbours
from ledgerwerk.llm.components import components


def lowest(nodes, links):
    parent = {n: n for n in nodes}

    def top(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        a, b = top(a), top(b)
        parent[max(a, b)] = min(a, b)
    return {n: top(n) for n in nodes}


def test_components(spark):
    rng = random.Random(1)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(180)] + [(i, i + 1) for i in range(400, 460)]
    got = components(spark.createDataFrame(links, "a long, b long")).collect()
    links = [(a, b) for a, b in links if a != b]
    want = lowest({n for link in links for n in link}, links)
    assert {r.node: r.component for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("block_shingles", [4_000_000, 400])
def test_near_duplicates_match_all_pairs(spark, block_shingles):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(3000)]
    texts = [None, "", " \n", "one", "One", "two words", "a b c", "a  B\tc"]
    for size in (12, 40, 80, 200):
        base = [rng.choice(words) for _ in range(size)]
        for _ in range(15):
            copy = list(base)
            for _ in range(rng.randrange(1 + size // 40)):
                copy[rng.randrange(size)] = rng.choice(words)
            texts.append(" ".join(copy))
        texts += [" ".join(base)] * 2 + [" ".join(rng.choice(words) for _ in range(size))]
    sets = []
    for text in texts:
        w = (text or "").lower().split()
        sets.append({tuple(w[i:i + 3]) for i in range(len(w) - 2)} if len(w) > 2 else {tuple(w)} if w else set())
    links = [(i, j) for j in range(len(sets)) for i in range(j)
             if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= 90 * len(sets[i] | sets[j])]
    docs = spark.createDataFrame([(i, t, 5, "x") for i, t in enumerate(texts)],
                                 "doc_id long, text string, region int, key string")
    got = near_duplicates.near_duplicate_components(docs, block_shingles=block_shingles).collect()
    assert {r.doc_id: r.component_id for r in got} == lowest(range(len(texts)), links)
    assert {r.doc_id: r.n_shingles for r in got} == {i: len(s) for i, s in enumerate(sets)}


def test_no_task_meets_a_whole_region(spark, monkeypatch):
    # One form text with differing entries: all share equal parts, and only each document's own copies link.
    rng = random.Random(4)
    form, texts = [f"f{i}" for i in range(200)], []
    for i in range(60):
        filled = list(form)
        for place in range(5, 200, 20):
            filled[place] = f"e{i}x{place}"
        texts.append(" ".join(filled))
        filled[rng.randrange(200)] = f"copy{i}"
        texts.append(" ".join(filled))
    tiled, tasks = near_duplicates._tiled, []

    def watched(linked, parts, block_shingles):
        pivots = tiled(linked, parts, block_shingles)
        tasks.extend(r["count"] for r in pivots.groupBy("region", "low", "high").count().collect())
        return pivots

    monkeypatch.setattr(near_duplicates, "_tiled", watched)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = near_duplicates.near_duplicate_components(docs, block_shingles=4000).collect()
    assert {r.doc_id: r.component_id for r in got} == {i: i - i % 2 for i in range(len(texts))}
    assert len(tasks) > 1 and max(tasks) * 198 < 10_000 < 60 * 198


def test_nearest_against_brute_force(spark):
    rng = np.random.default_rng(3)
    vectors = rng.standard_normal((600, 24)).astype(np.float32)
    vectors[10:14] = vectors[50]
    rows = [(i, v.tolist(), "x") for i, v in enumerate(vectors)]
    rows += [(700, None, "x"), (800, [0.0] * 24, "x"), (900, [float("nan")] * 24, "x"), (901, [None] * 24, "x"),
             (902, [1.0, 2.0], "x")]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string")
    got = neighbours.nearest(table, table.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect()
    found = total = 0
    exact = vectors.astype(np.float64)
    for query in range(0, 600, 50):
        distance = np.sqrt(((exact - exact[query]) ** 2).sum(axis=1))
        distance[query] = np.inf
        want = np.lexsort((np.arange(600), distance))[:10].tolist()
        mine = [r for r in got if r.query_id == query]
        assert [r["rank"] for r in mine] == list(range(1, 11))
        assert [r.score for r in mine] == pytest.approx(distance[[r.vec_id for r in mine]].tolist(), abs=1e-12)
        found, total = found + len(set(want) & {r.vec_id for r in mine}), total + 10
    assert found >= 0.9 * total and {r.query_id for r in got} == set(range(0, 600, 50))
    assert [r.vec_id for r in got if r.query_id == 50][:4] == [10, 11, 12, 13]
    assert neighbours.nearest(table.limit(0), table.limit(0)).count() == 0


def test_packed_codes_bound_distances():
    rng = np.random.default_rng(5)
    dimensions, turn = 70, neighbours.rotation(70)
    vectors, queries = rng.standard_normal((400, dimensions)), rng.standard_normal((30, dimensions))
    turned, length = vectors @ turn, np.linalg.norm(vectors, axis=1)
    codes = [c.tobytes() for c in np.packbits(turned > 0, axis=1, bitorder="little")]
    fit = np.abs(turned).sum(axis=1) / length / np.sqrt(dimensions)
    least, most = neighbours.PackedVectors(codes, length, fit, dimensions).bounds(queries @ turn)
    exact = ((queries[:, None] - vectors) ** 2).sum(axis=2)
    assert ((least <= exact) & (exact <= most)).mean() > 0.99
    assert np.corrcoef(((least + most) / 2).ravel(), exact.ravel())[0, 1] > 0.8


def test_nearest_in_clusters_blocks_and_shares(spark, monkeypatch):
    """A third of all vectors are equal, groups are cut into many parts, and some ids repeat."""
    monkeypatch.setattr(neighbours, "BLOCK_VALUES", 800)
    monkeypatch.setattr(neighbours, "SHARE_VALUES", 80)
    rng = np.random.default_rng(4)
    vectors = 20 * rng.standard_normal((12, 8))[rng.integers(0, 12, 1500)] + rng.standard_normal((1500, 8))
    vectors[::3] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(7, vectors[30].tolist()), (None, vectors[1].tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, table.where("vec_id % 50 = 0")).toPandas().sort_values(["query_id", "rank"])
    ids, every = np.array([*range(1500), 7]), np.vstack([vectors, vectors[30]])
    found = 0
    for query in range(0, 1500, 50):
        distance = np.where(ids == query, np.inf, np.sqrt(((every - vectors[query]) ** 2).sum(axis=1)))
        want = np.lexsort((ids, distance))[:10]
        mine = got[got.query_id == query]
        assert len(mine) == 10
        found += len(set(ids[want]) & set(mine.vec_id))
        if query % 3 == 0:
            assert mine.vec_id.tolist() == ids[want].tolist()
    assert found >= 0.9 * 300


def test_a_line_in_many_unrelated_texts_forms_no_region(spark, monkeypatch):
    """Texts that only have a line in common are never compared, and the links between others are found."""
    rng, compared = random.Random(8), []
    line = " ".join(f"line{i}" for i in range(12))
    texts = [f"{' '.join(f'w{rng.randrange(10**6)}' for _ in range(90))} {line}" for _ in range(300)]
    texts += [texts[i].replace(texts[i].split()[40], "other") for i in range(0, 60, 2)]
    joined = near_duplicates.components
    monkeypatch.setattr(near_duplicates, "components", lambda edges: compared.append(edges.count()) or joined(edges))
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r.component_id for r in near_duplicates.near_duplicate_components(docs, percent=80, size=5).collect()}
    assert got == {i: i if i < 300 else 2 * (i - 300) for i in range(330)}
    assert compared[0] < 2 * 30 * 100
