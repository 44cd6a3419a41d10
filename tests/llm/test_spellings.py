"""Spelling variants against a comparison of all pairs, on small rows made up here."""

from __future__ import annotations

import random
from collections import Counter, defaultdict

from ledgerwerk.llm import spellings


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def plain_groups(texts):
    counts = Counter(w for t in texts for w in spellings.WORD.findall(t or ""))
    words = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    form, near = {}, {}
    for w, n in words.items():
        near[w] = [v for v in words if one_edit(w, v)]
        best = min(near[w], key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= 2 * n else None

    def root(w):
        return root(form[w]) if form[w] else w
    return sorted((w, form[w] or "", root(w), n, len(near[w]), words.get(form[w], 0)) for w, n in words.items())


def check(spark, texts):
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n int")
    got = [(r.word, r.form or "", r.root, r.n, r.n_near, r.form_n or 0) for r in spellings.spelling_groups(docs).collect()]
    assert sorted(got) == plain_groups(texts)


def corpus(rng, n, letters="abé"):
    words = ["".join(rng.choice(letters) for _ in range(rng.randrange(4, 8))) for _ in range(n)]
    return [" ".join(w for _ in range(rng.choice([1, 3, 6, 14, 40]))) for w in words] + [None, "", "x" * 5000, "aaaaa " * 3]


def test_groups_equal_all_pairs(spark):
    check(spark, corpus(random.Random(1), 300))


def test_groups_with_frequent_grams_and_shared_lists(spark, monkeypatch):
    monkeypatch.setattr(spellings, "FREQUENT", 5)
    monkeypatch.setattr(spellings, "LIST_WORDS", 7)
    check(spark, corpus(random.Random(2), 400))


def test_index_shares_a_gram_for_every_edit():
    rng = random.Random(4)
    words = ["".join(rng.choice("ab") for _ in range(rng.randrange(5, 9))) for _ in range(200)]
    counts = Counter(f"^{w}$"[i:i + n] for w in words for n in range(2, 6) for i in range(len(w) + 3 - n))
    for least in (1, 3, 20, 1000):
        frequent = {g: n for g, n in counts.items() if n >= least}
        held = defaultdict(set)
        for w in words:
            held[w].update(spellings.index_grams(w, frequent, 5))
        assert all(held[a] & held[b] for a in held for b in held if one_edit(a, b))


def test_no_words(spark):
    check(spark, [None, "", "ab cd"])
