"""Text operators against plain Python versions, on small rows made up here."""

from __future__ import annotations

import datetime as dt
import hashlib
import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerwerk.llm import leaks, licenses, mixing, passages, pseudonyms, token_files, toxicity, word_pieces
from ledgerwerk.llm.elias_fano import EliasFano

SCHEMA = "doc_id long, text string, source string, n_words string, pack string"
ODD_TEXTS = [None, "", " \t\n", "one", "A b  c d \x1c e"]


def frame(spark, texts, source="s"):
    """Documents with extra columns whose names clash with the operators' own."""
    return spark.createDataFrame([(i, t, source, "x", "y") for i, t in enumerate(texts)], SCHEMA)


def babble(rng, n, words="ab cd ef gh ij kl mn op qr st uv wx".split()):
    return " ".join(rng.choice(words) for _ in range(n))


def test_passages_match_brute_force(spark):
    rng = random.Random(1)
    shared = babble(rng, 40)
    texts = ODD_TEXTS + [babble(rng, rng.randrange(60)) for _ in range(30)]
    texts += [f"{babble(rng, 9)} {shared} {babble(rng, 5)}" for _ in range(3)] + [babble(rng, 20)] * 3
    texts += [f"{shared[:60]}\n{babble(rng, 3)} {shared[:60]}", babble(rng, 3000)]
    window = 7
    words = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i:i + window]) for w in words for i in range(len(w) - window + 1))
    got = {r.doc_id: r for r in passages.without_repeats(frame(spark, texts), window).collect()}
    assert len(got) == len(texts)
    for doc_id, w in enumerate(words):
        gone = {i + k for i in range(len(w) - window + 1) if seen[tuple(w[i:i + window])] > 1 for k in range(window)}
        kept = " ".join(x for i, x in enumerate(w) if i not in gone)
        assert (got[doc_id].n_words, got[doc_id].n_removed) == (len(w), len(gone))
        assert got[doc_id].kept_sha256 == hashlib.sha256(kept.encode()).hexdigest()
        assert got[doc_id].kept is None or bytes(got[doc_id].kept).decode() == kept


def test_passages_of_an_empty_table(spark):
    assert passages.without_repeats(frame(spark, ["x"]).limit(0)).count() == 0


def test_license_phrases_and_templates(spark):
    texts = ODD_TEXTS + ["Hello. Released UNDER the MIT-License!\nunder the mit license", "Licensed under CC BY-NC 4.0.",
                         "the commit license", "x " * 500 + "Apache License, Version 2.0",
                         "licensed beneath the GNU General Public License, version 3"]
    got = {r.doc_id: r for r in licenses.find_licenses(frame(spark, texts)).collect()}
    n = len(ODD_TEXTS)
    assert all(got[i].n_base == 0 and got[i].labels == "" and got[i].score == 0 for i in range(n))
    assert (got[n].n_base, got[n].first_word, got[n].last_word, got[n].base_labels) == (2, 2, 6, "mit")
    assert (got[n + 1].n_base, got[n + 1].first_word, got[n + 1].base_labels) == (1, 2, "cc-by-nc")
    assert got[n + 2].n_base == 0
    assert (got[n + 3].first_word, got[n + 3].base_labels, got[n + 3].score) == (500, "apache-2", 1.0)
    assert got[n + 4].base_labels == "" and got[n + 4].labels == "gpl-3" and 0.8 <= got[n + 4].score < 1


def test_wrapped_license_notices(spark):
    mit = ("/* Permission is hereby granted, free of charge, to any person obtaining a copy\n"
           " * of this software and associated documentation files (the \"Software\"), to deal\n"
           " * in the Software without restriction, including without limitation the rights */")
    bsd = ("# Redistribution and use in source and binary forms, with or without\n"
           "# modification, are permitted provided that the following conditions are met:")
    texts = [lead + notice for notice in (mit, bsd) for lead in ("", "x " * 50, "x\n" * 1000)]
    got = {r.doc_id: r.labels for r in licenses.find_licenses(frame(spark, texts)).collect()}
    assert [got[i] for i in range(6)] == ["mit"] * 3 + ["bsd"] * 3


def test_license_templates_need_the_words_that_name_them(spark):
    labels = {"Creative Commons Attribution 4.0 International License": "cc-by", "licensed under CC BY 4.0": "cc-by",
              "released under the Apache License": "", "Licensed under the Apache License, Version 1.0": "",
              "licensed under the GNU General Public License version 2": "gpl-2", "Some rights reserved by all of us": "",
              "Creative Commons Attribution-NonCommercial 4.0 International License": "cc-by-nc",
              "released with the MIT license": "mit", "licensed by the GNU General Public License, version 3": "gpl-3",
              "licensed with the Apache License, Version 2.0": "apache-2"}
    got = {r.doc_id: r.labels for r in licenses.find_licenses(frame(spark, list(labels))).collect()}
    assert {text: got[i] for i, text in enumerate(labels)} == labels


def test_neighbouring_licenses_are_told_apart(spark):
    cases = {"Licensed under CC BY 4.0.": "cc-by", "Licensed under CC BY-SA 4.0.": "cc-by-sa",
             "Licensed under CC BY-NC 4.0.": "cc-by-nc", "CC0 1.0 Universal, Public Domain Dedication": "cc0",
             "Creative Commons Attribution-ShareAlike 4.0 International License": "cc-by-sa",
             "licensed under the GNU General Public License, version 2": "gpl-2",
             "licensed under the GNU General Public License, version 3": "gpl-3",
             "licensed under the GNU Lesser General Public License": "lgpl",
             "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
             "hereby granted": "isc",
             "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.": "mpl-2"}
    got = licenses.find_licenses(frame(spark, list(cases))).orderBy("doc_id").collect()
    assert [r.labels for r in got] == list(cases.values())


def test_phrase_places_match_plain_search(spark):
    rng = random.Random(9)
    phrases = {"a b a": "x", "b": "y", "c c": "z"}
    texts = [" ".join(rng.choice("abc") for _ in range(n)) for n in (1, 5, 60, 700)] + ["a b a " * 80_000]
    got = licenses.find_licenses(frame(spark, texts), phrases, {"q r s": "q"}).orderBy("doc_id").collect()
    for row, text in zip(got, texts):
        words = text.split()
        places = [(i, label) for p, label in phrases.items() for i in range(len(words))
                  if words[i:i + len(p.split())] == p.split()]
        at = [i for i, _ in places]
        assert (row.n_base, row.first_word, row.last_word) == (len(at), min(at, default=None), max(at, default=None))
        assert row.base_labels == ",".join(sorted({label for _, label in places}))


def test_license_set_join_is_exact():
    rng = random.Random(2)
    words = [w.encode() for w in "a b c d e f g h i j".split()]
    templates = {" ".join(rng.sample([w.decode() for w in words], rng.randrange(2, 8))): str(i) for i in range(20)}
    index = licenses.TemplateIndex(templates, {w: i for i, w in enumerate(words)}, 0.7)
    for _ in range(300):
        block = [rng.choice(words) for _ in range(rng.randrange(10))]
        sets = {label: {w.encode() for w in text.split()} for text, label in templates.items()}
        want = {label for label, s in sets.items() if len(s & set(block)) >= 0.7 * len(s) - 1e-9}
        assert {label for label, _ in index.matches(block)} == want


def test_toxicity_on_held_out_rows(spark):
    # The insults are nonsense words made up for this test.
    rng = random.Random(3)
    ordinary = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    texts, toxic = [], []
    for i in range(600):
        words = [rng.choice(ordinary) for _ in range(60)]
        toxic.append(int(i % 3 == 0))
        if toxic[-1]:
            for _ in range(4):
                words.insert(rng.randrange(60), rng.choice(["zurkwopple", "quimblex", "vyrnostrum"]))
        texts.append(" ".join(words))
    docs = frame(spark, texts)
    labels = spark.createDataFrame([(i, None, t) for i, t in enumerate(toxic)], "doc_id long, quality int, toxic int")
    got = {r.doc_id: r.score for r in toxicity.toxicity_scores(docs, toxicity.train_from_labels(docs, labels)).collect()}
    unseen = [i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0]
    assert sum((got[i] >= 0.5) == bool(toxic[i]) for i in unseen) >= 0.95 * len(unseen)
    odd = toxicity.toxicity_scores(frame(spark, ODD_TEXTS), toxicity.train([])).collect()
    assert len(odd) == len(ODD_TEXTS) and all(0 <= r.score <= 1 for r in odd)


@pytest.mark.parametrize("values", [[], [0], [5], [0, 0, 0], [3, 3, 900_000], list(range(0, 5000, 7)),
                                    sorted(random.Random(4).sample(range(2**40), 1500))])
def test_elias_fano_round_trip(values):
    data = EliasFano.encode(np.array(values, dtype=np.uint64)).to_bytes()
    read, used = EliasFano.from_bytes(memoryview(data + b"more"))
    assert used == len(data) and read.values().tolist() == values
    assert [read[i] for i in range(len(values))] == values


def test_token_files_round_trip(spark, tmp_path):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    texts = ODD_TEXTS + ["It's  two  spaces \n and lines.\nNext,word <|endoftext|> end ", "a" * 3000, "é ñ.\n\nX  ", "end."]
    docs = frame(spark, texts).repartition(3)
    files = token_files.write_token_files(docs, path, f"file://{tmp_path}/ids", ids_per_file=50)
    back = token_files.read_token_files(files, f"file://{tmp_path}/ids")
    assert files.count() > 2 and back.select(F.spark_partition_id()).distinct().count() > 1
    got = sorted(back.collect())
    start = 0
    for doc_id, row in enumerate(got):
        ids = Tokenizer.from_file(path).encode(texts[doc_id] or "", add_special_tokens=False).ids + [0]
        assert tuple(row) == (doc_id, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)
    data = token_files.TokenFile(token_files.file_bytes([None, 7, 7], [b"\1\0\0\0", b"", b"\2\0\0\0\3\0\0\0"]))
    assert [(d, i.tolist()) for d, i in data.documents()] == [(None, [1]), (7, []), (7, [2, 3])]
    assert data.span(2).tolist() == [2, 3]


def test_word_pieces_match_plain_greedy_search():
    rng = random.Random(5)
    vocabulary = {"".join(rng.choice(" abc") if i == 0 else rng.choice("abc") for i in range(rng.randrange(1, 6))).encode()
                  for _ in range(60)} - {b"c"}
    counter = word_pieces.PieceCounter(vocabulary)

    def greedy(text):
        pieces = 0
        while text:
            size = next((n for n in range(len(text), 0, -1) if text[:n] in vocabulary), 0)
            if not size:
                return 1
            text, pieces = text[size:], pieces + 1
        return pieces

    for _ in range(3000):
        word = "".join(rng.choice("abc") for _ in range(rng.randrange(12))).encode()
        assert counter[word] == greedy(b" " + word)


def test_leaks_with_edits(spark):
    rng = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz    "
    items = ["".join(rng.choice(letters) for _ in range(n)).strip() for n in (60, 150, 300)]
    edited = items[1][:50] + "XY" + items[1][51:90] + items[1][93:]
    noise = ["".join(rng.choice(letters) for _ in range(400)) for _ in range(20)]
    texts = ODD_TEXTS + noise + [noise[0] + items[0].upper() + noise[1], edited, items[2][:150], items[2], noise[2] + items[1]]
    table = spark.createDataFrame([*enumerate(items), (8, None), (9, "short")], "item_id long, text string")
    got = {(r.doc_id, r.item_id): r for r in leaks.benchmark_passages(frame(spark, texts), table).collect()}
    n = len(ODD_TEXTS) + len(noise)
    assert set(got) == {(n, 0), (n + 1, 1), (n + 3, 2), (n + 4, 1)}
    assert (got[n, 0].start, got[n, 0].end, got[n, 0].edits) == (400, 400 + len(items[0]), 0)
    assert got[n + 1, 1].edits == 5
    assert leaks.benchmark_passages(frame(spark, texts), table.limit(0)).count() == 0


def test_mix_reads_everything_within_limits(spark):
    rows = [(i, "w " * 20, "big" if i < 3000 else None if i < 3300 else "small") for i in range(3500)]
    docs = spark.createDataFrame([*rows, (9999, None, "silent")], "doc_id long, text string, source string")
    got = mixing.mix_sources(docs, max_repeats=1.5).collect()
    times = Counter(r.doc_id for r in got)
    assert len(times) == 3501 and {times[i] for i in range(3000)} == {1} and max(times.values()) == 2
    read = Counter(r.source for r in got)
    assert read["small"] == pytest.approx(1.5 * 200, rel=0.15) and 300 < read[None] < 450
    assert all(0 <= r.position < 1 for r in got)
    for budget in (20_000, 200_000):
        mixed = mixing.mix_sources(docs, max_repeats=1.5, budget=budget).collect()
        assert 20 * sum(r.source != "silent" for r in mixed) == pytest.approx(budget, rel=0.1)
        weights = {r.source: r.weight for r in mixed}
        read = Counter(r.source for r in mixed)
        assert all(20 * read[s] == pytest.approx(w * budget, rel=0.25) for s, w in weights.items() if s != "silent")
    sources = spark.createDataFrame([("a", 1000), ("b", 10)], "source string, tokens long")
    assert mixing.find_exponent(sources, 10) == pytest.approx(0.5, abs=1e-4)
    assert mixing.find_exponent(sources.limit(0)) == 1


def test_pseudonyms_keep_format_and_link(spark):
    # All values are made up; 4111111111111111 is the usual test card number.
    values = ["ann.lee7@mail.example.com", "4111111111111111", "4111 1111 1111 1111", "10.20.30.40", "+1 (212) 555-0100",
              "1987-06-05", "05.06.1987", "123-45-6789"]
    same = ["4111111111111112", "300.1.2.3", "1987-13-45", "v1.2.3", "12345", "3.14"]
    texts = [None, "", *(f"see {v}, or {v}." for v in values), *(f"see {v} there" for v in same)]
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(frame(spark, texts), "key").collect()}
    assert got[0].text is None and got[1].text == ""
    new = []
    for i, value in enumerate(values, 2):
        first, second = re.fullmatch("see (.*), or (.*)\\.", got[i].text).groups()
        assert first == second != value and got[i].n_replaced == 2
        shape = re.sub("[a-z]", "a", re.sub(r"\d+" if "." in value else r"\d", "9", first))
        assert shape == re.sub("[a-z]", "a", re.sub(r"\d+" if "." in value else r"\d", "9", value))
        new.append(first)
    assert new[1] == new[2].replace(" ", "")
    assert dt.date.fromisoformat(new[5]) == dt.datetime.strptime(new[6], "%d.%m.%Y").date()
    for i, value in enumerate(same, 2 + len(values)):
        assert got[i].text == texts[i] and got[i].n_replaced == 0


def test_cards_beside_other_numbers(spark):
    # All values are made up; the card numbers are the usual test ones.
    card, spaced, amex = "4111111111111111", "4111 1111 1111 1111", "3782 822463 10005"
    texts = [f"{spaced} 05/27", f"{card} 123", f"no 12 {card}", f"05 27 {spaced}", f"2027 {spaced} 123", f"{amex} 1234",
             f"{spaced} {card} 5500-0000-0000-0004", f"{spaced} 1987-06-05", f"{card} 123-45-6789", "12 34 " * 3000 + card,
             "41 11 11 11 11 11 11 11"]
    got = {r.doc_id: r for r in pseudonyms.pseudonymised(frame(spark, texts), "key").collect()}
    assert [got[i].n_replaced for i in (0, 1, 2, 3, 4, 5, 6, 7, 8, 10)] == [1] * 6 + [3, 2, 2, 1]
    new = got[1].text[:16]
    split = " ".join(new[i:i + 4] for i in range(0, 16, 4))
    assert new != card and [got[i].text for i in range(5)] == [
        f"{split} 05/27", f"{new} 123", f"no 12 {new}", f"05 27 {split}", f"2027 {split} 123"]
    assert got[5].text.endswith(" 1234") and amex not in got[5].text
    assert got[6].text.startswith(f"{split} {new} ") and "5500-0000" not in got[6].text
    assert got[7].text.startswith(split) and got[8].text.startswith(new) and got[9].text.endswith(new)


def test_dates_stay_apart_in_every_layout(spark):
    days = [dt.date(2000, 1, 1) + dt.timedelta(i) for i in range(1461)] + [dt.date(1900, 1, 1), dt.date(2102, 6, 30)]
    texts = [d.strftime(layout) for layout in ("%Y-%m-%d", "%m/%d/%Y", "%d/%m/%Y") for d in days]
    got = [r.text for r in pseudonyms.pseudonymised(frame(spark, texts), "key").orderBy("doc_id").collect()]

    def read(text):
        month, day, year = map(int, text.split("/"))
        return dt.date(year, month, day) if month <= 12 else dt.date(year, day, month)

    iso, slashes = [dt.date.fromisoformat(t) for t in got[:len(days)]], got[len(days):]
    assert len(set(iso)) == len(days) and sum(a == b for a, b in zip(iso, days)) < 5
    new = dict(zip(days, iso))
    assert [read(t) for t in slashes] == [new[read(t)] for t in texts[len(days):]]


def test_numbers_are_checked_before_they_are_replaced(spark):
    # All values are made up; the account numbers are the usual examples of their format.
    accounts = ["GB82 WEST 1234 5698 7654 32", "DE89370400440532013000", "FR14 2004 1010 0505 0001 3M02 606"]
    valid = [*accounts, "123-45-6789", "212 555 0100", "bo@mail.example.com", "al@mail.example.com"]
    other = ["000-00-0000", "666-12-3456", "123-00-4567", "112 555 0100", "GB83 WEST 1234 5698 7654 32", "31/02/2001"]
    texts = [f"to {v} OR so" for v in valid + other]
    got = [r.text[3:-6] for r in pseudonyms.pseudonymised(frame(spark, texts), "key").orderBy("doc_id").collect()]
    assert got[len(valid):] == other and not set(got) & set(valid)
    for old, new in zip(accounts, got):
        assert re.sub("[A-Z]", "A", re.sub(r"\d", "9", old)) == re.sub("[A-Z]", "A", re.sub(r"\d", "9", new))
        plain = new.replace(" ", "")
        assert new[:2] == old[:2] and int("".join(str(int(c, 36)) for c in plain[4:] + plain[:4])) % 97 == 1
    assert re.fullmatch(r"(?!000|666)\d{3}-(?!00)\d\d-(?!0000)\d{4}", got[3])
    assert re.fullmatch(r"\d{3} \d{3} \d{4}", got[4])
    domains = {t.split("@")[1] for t in got[5:7]}
    assert len(domains) == 1 and domains.pop().endswith(".com") and "example" not in got[5]
