"""Find licence notices: exact phrases, and text blocks that contain most of a template's words.

The set join is exact.  A template's words are ordered by how often the whole corpus uses
them, rarest first.  A block that contains the share `threshold` of a template must hold one
of its first few words (prefix filter), have enough distinct words (length filter), and still be
able to reach the share from where the two first meet (positional filter).
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.llm.store import table
from ledgerwerk.llm.words import batched, rows

#: Phrases whose words must stand side by side, and the licence each names.
PHRASES = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
#: Notices as their licences word them, with the licence each belongs to.
TEMPLATES = {
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": "mit",
    "licensed under the apache license version 2 0": "apache-2",
    "you may not use this file except in compliance with the license you may obtain a copy of the license at": "apache-2",
    "licensed under cc by nc 4 0": "cc-by-nc",
    "creative commons attribution noncommercial 4 0 international license": "cc-by-nc",
    "licensed under cc by 4 0": "cc-by",
    "creative commons attribution 4 0 international license": "cc-by",
    "licensed under cc by sa 4 0": "cc-by-sa",
    "creative commons attribution sharealike 4 0 international license": "cc-by-sa",
    "cc0 1 0 universal public domain dedication": "cc0",
    "licensed under the gnu general public license version 2": "gpl-2",
    "licensed under the gnu general public license version 3": "gpl-3",
    "licensed under the gnu lesser general public license": "lgpl",
    "this source code form is subject to the terms of the mozilla public license": "mpl-2",
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": "isc",
    "redistribution and use in source and binary forms with or without modification are permitted": "bsd",
    "all rights reserved": "all-rights-reserved",
}
#: Wordings that tell a template's licence from its neighbours; a window must hold one of them, its words side by side.
ESSENTIAL = {
    "released under the mit license": ("the mit", "mit license", "mit licence"),
    "permission is hereby granted free of charge to any person obtaining a copy of this software and associated "
    "documentation files to deal in the software without restriction": ("without restriction",),
    "licensed under the apache license version 2 0": ("version 2", "license 2", "apache 2", "v2"),
    "licensed under cc by nc 4 0": ("nc", "noncommercial", "non commercial"),
    "creative commons attribution noncommercial 4 0 international license": ("nc", "noncommercial", "non commercial"),
    "licensed under cc by 4 0": ("cc by 4", "cc by license", "cc by 3", "cc by 2"),
    "creative commons attribution 4 0 international license": ("attribution 4", "attribution 3", "attribution license",
                                                               "attribution international"),
    "licensed under cc by sa 4 0": ("by sa",),
    "creative commons attribution sharealike 4 0 international license": ("attribution sharealike",
                                                                          "attribution share alike"),
    "cc0 1 0 universal public domain dedication": ("cc0",),
    "licensed under the gnu general public license version 2": ("version 2", "license 2", "license v2", "gpl 2", "gpl v2",
                                                                "gplv2"),
    "licensed under the gnu lesser general public license": ("lesser general", "lgpl"),
    "this source code form is subject to the terms of the mozilla public license": ("mozilla public",),
    "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby "
    "granted": ("with or without fee", "without fee is hereby"),
    "licensed under the gnu general public license version 3": ("version 3", "license 3", "license v3", "gpl 3", "gpl v3",
                                                                "gplv3"),
    "all rights reserved": ("all rights",),
}
THRESHOLD = 0.8
#: Texts are read as windows of so many words, or twice the longest template if that is more, that overlap by half.
BLOCK_WORDS = 64

_SEPARATORS = bytes(c for c in range(128) if not (48 <= c <= 57 or 65 <= c <= 90 or 97 <= c <= 122))
_TO_WORDS = bytes.maketrans(_SEPARATORS + bytes(range(65, 91)), b" " * len(_SEPARATORS) + bytes(range(97, 123)))


def blocks(words: list[bytes], overlap: int = BLOCK_WORDS // 2) -> Iterator[list[bytes]]:
    """Windows over a whole text; any run of up to `overlap` words lies in one, however its lines are wrapped."""
    for start in range(0, max(len(words) - overlap, 1), overlap):
        yield words[start:start + 2 * overlap]


def starts(joined: bytes, phrase: bytes) -> list[int]:
    """Word numbers at which `phrase` starts in `joined`, where one space stands before and after every word."""
    found, word, last, at = [], 0, 0, joined.find(phrase)
    while at >= 0:
        word, last = word + joined.count(b" ", last, at), at
        found.append(word)
        at = joined.find(phrase, at + 1)
    return found


class TemplateIndex:
    """Templates as word sets in one global order, with their prefixes indexed."""

    def __init__(self, templates: dict[str, str], frequency: dict[bytes, int], threshold: float,
                 essential: dict[str, tuple[str, ...]] | None = None):
        self.templates, self.prefix = [], {}
        for text, label in templates.items():
            words = sorted(set(text.encode().split()), key=lambda w: (frequency.get(w, 0), w))
            need = math.ceil(threshold * len(words) - 1e-9)
            for position, word in enumerate(words[:len(words) - need + 1]):
                self.prefix.setdefault(word, []).append((len(self.templates), position))
            wordings = [b" %s " % w.encode() for w in (essential or {}).get(text, ())]
            self.templates.append((words, need, label, wordings))

    def matches(self, block: list[bytes]) -> Iterator[tuple[str, float]]:
        """(label, containment) of every template that the block holds up to the threshold, with an essential wording."""
        found, tried = set(block), set()
        for word in found & self.prefix.keys():
            for number, _ in self.prefix[word]:
                if number in tried:
                    continue
                tried.add(number)
                words, need, label, wordings = self.templates[number]
                first = next(i for i, w in enumerate(words) if w in found)
                if len(found) < need or len(words) - first < need:
                    continue
                shared = sum(w in found for w in words)
                if shared >= need and (not wordings or any(w in b" %s " % b" ".join(block) for w in wordings)):
                    yield label, shared / len(words)


def word_frequencies(docs: DataFrame, words: set[bytes]) -> dict[bytes, int]:
    """How often each of `words` occurs in all texts; the result is as small as `words`."""
    schema = pa.schema([("word", pa.binary()), ("n", pa.int64())])

    def count(batches):
        totals = dict.fromkeys(words, 0)
        for (text,) in rows(batches, "text"):
            for word in filter(words.__contains__, (text or b"").translate(_TO_WORDS).split()):
                totals[word] += 1
        yield from totals.items()

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda b: batched(count(b), schema), "word binary, n long")
    return {bytes(r.word): r.n for r in counted.groupBy("word").agg(F.sum("n").alias("n")).collect()}


_FOUND = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
                    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()),
                    ("score", pa.float64())])


def find_licenses(docs: DataFrame, phrases: dict[str, str] | None = None, templates: dict[str, str] | None = None,
                  threshold: float = THRESHOLD, essential: dict[str, tuple[str, ...]] | None = None) -> DataFrame:
    """Licences named in every text: one row per input row, a null text counting as empty.

    `n_base`, `first_word` and `last_word` tell how many places hold a phrase and where the first and
    last start; `labels` adds the licences of matching templates, and `score` is the best match, 1 for a phrase.
    `essential` gives templates wordings of which a match must hold one.
    """
    phrases, templates = phrases or PHRASES, templates or TEMPLATES
    vocabulary = {w for t in templates for w in t.encode().split()}
    index = TemplateIndex(templates, word_frequencies(docs, vocabulary), threshold,
                          ESSENTIAL if essential is None else essential)
    wanted = [(b" %s " % p.encode(), label) for p, label in phrases.items()]
    overlap = max(BLOCK_WORDS // 2, *(len(t.split()) for t in templates))
    watched = index.prefix.keys() | {max(p.split(), key=len) for p, _ in wanted}

    def find(batches):
        for doc_id, text in rows(batches, "doc_id", "text"):
            words = (text or b"").translate(_TO_WORDS).split()
            places, base, more, score = [], set(), set(), 0.0
            if not watched.isdisjoint(words):
                joined = b" " + b" ".join(words) + b" "
                for phrase, label in wanted:
                    before = starts(joined, phrase)
                    places += before
                    if before:
                        base.add(label)
                for block in blocks(words, overlap):
                    for label, share in index.matches(block):
                        more.add(label)
                        score = max(score, share)
            yield (doc_id, len(words), len(places), min(places, default=None), max(places, default=None),
                   ",".join(sorted(base)), ",".join(sorted(base | more)), 1.0 if base else score)

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda b: batched(find(b), _FOUND), "doc_id long, n_words long, n_base long, first_word long, last_word long, "
        "base_labels string, labels string, score double")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and templates found in every document."""
    return find_licenses(table(spark, data_dir, "documents"))
