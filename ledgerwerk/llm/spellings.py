"""Group spelling variants: words one edit apart, found through an index of grams of varying length.

1. Grams that many words hold are extended by the letter that follows, so that lists of the index stay short
   and the dictionary of frequent grams stays small.
2. Each word is cut into one gram per start.  No edit of one letter can affect more of them than the most that
   overlap at one place.  So of any two words one edit apart, each has a common gram among its rarest ones, up to
   one more than that bound, and only these are put into the index.
3. The words on a list are merged by the forms that they have with one letter left out, which gives exactly
   the words one edit apart, without comparing all words of the list.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerwerk.llm.store import stored
from ledgerwerk.llm.words import batched, rows

#: Letters of the Latin alphabet with their Western European accents.
WORD = re.compile("[a-zÀ-ÿ]+")
#: Distinct words that a task counts before it sends them on.
COUNTED_WORDS = 500_000
#: Bound of the gram dictionary, per gram length, and the fewest words that make a gram frequent.
DICTIONARY, FREQUENT = 100_000, 100
#: Words that are merged at once, and index entries that a task takes.
LIST_WORDS, BUCKET_ENTRIES = 20_000, 200_000

_COUNTS = pa.schema([("word", pa.string()), ("n", pa.int64())])


def _counted(found: Iterator[list[str]]) -> Iterator[tuple[str, int]]:
    held: Counter = Counter()
    for items in found:
        held.update(items)
        if len(held) > COUNTED_WORDS:
            yield from held.items()
            held = Counter()
    yield from held.items()


def word_counts(docs: DataFrame, shortest: int = 5, fewest: int = 3) -> DataFrame:
    """(word, n) for words of `shortest` letters or more that `docs` hold `fewest` times or more.

    Only A-Z are lower-cased.  Null texts have no words.
    """
    def count(batches):
        for word, n in _counted(WORD.findall((text or b"").lower().decode(errors="replace")) for text, in rows(batches, "text")):
            if len(word) >= shortest:
                yield word, n

    counted = docs.select(F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda b: batched(count(b), _COUNTS, 10_000), "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= fewest)


def frequent_grams(words: DataFrame, longest: int) -> dict[str, int]:
    """Grams of 2 to `longest` characters that many words hold, at most DICTIONARY of each length."""
    def cut(word: str) -> list[str]:
        text = f"^{word}$"
        return [text[i:i + n] for n in range(2, longest + 1) for i in range(len(text) - n + 1)]

    counts = words.select("word").mapInArrow(
        lambda b: batched(_counted(cut(w) for w, in rows(b, "word")), _COUNTS, 10_000), "word string, n long")
    places = words.agg(F.sum(F.length("word") + 1)).first()[0] or 0
    least = max(FREQUENT, places // DICTIONARY + 1)
    return dict(counts.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least).collect())


def index_grams(word: str, frequent: dict[str, int], longest: int) -> list[str]:
    """The grams under which `word` stands in the index."""
    text = f"^{word}$"
    grams, edges = [], [0] * (len(text) + 1)
    for start in range(len(text) - 1):
        end = start + 2
        while end < min(start + longest, len(text)) and text[start:end] in frequent:
            end += 1
        grams.append(text[start:end])
        edges[start] += 1
        edges[end] -= 1
    affected = max(accumulate(edges))
    return list(dict.fromkeys(sorted(grams, key=lambda g: (frequent.get(g, 0), g))[:affected + 1]))


def forms(word: str) -> list[tuple[int, str]]:
    """The word itself (-1) and what is left of it without each letter."""
    return [(-1, word)] + [(i, word[:i] + word[i + 1:]) for i in range(len(word))]


def share(form: str, shares: int) -> int:
    return zlib.crc32(form.encode()) % shares


def near_words(words: list[str], part: int = 0, parts: int = 1) -> Iterator[tuple[str, str]]:
    """Pairs of `words` that are one inserted, deleted or replaced letter apart, some more than once.

    With `parts`, only pairs whose common form falls to `part`.
    """
    places: dict[str, list] = defaultdict(list)
    for word in words:
        for i, form in forms(word):
            if parts == 1 or share(form, parts) == part:
                places[form].append((i, word))
    for found in places.values():
        if len(found) > 1:
            by_place = defaultdict(list)
            for i, word in found:
                by_place[i].append(word)
            whole = by_place.pop(-1, [])
            for same in by_place.values():
                for at, word in enumerate(same):
                    for other in whole + same[:at]:
                        yield min(word, other), max(word, other)


_ENTRIES = pa.schema([("bucket", pa.int64()), ("gram", pa.string()), ("part", pa.int32()), ("parts", pa.int32()),
                      ("word", pa.string())])
_PAIRS = pa.schema([("a", pa.string()), ("b", pa.string())])


def near_pairs(words: DataFrame, shortest: int = 5) -> DataFrame:
    """(a, b) once for every two distinct words that are one edit apart.  Words have `shortest` letters or more."""
    longest = min(shortest, 5)
    frequent = frequent_grams(words, longest)
    buckets = max(int(words.sparkSession.conf.get("spark.sql.shuffle.partitions")), 5 * words.count() // BUCKET_ENTRIES)

    def entries(batches):
        for word, in rows(batches, "word"):
            for gram in index_grams(word, frequent, longest):
                parts = -(-frequent.get(gram, 0) // LIST_WORDS) or 1
                for part in {share(f, parts) for _, f in forms(word)} if parts > 1 else (0,):
                    yield share(f"{gram}{part}", buckets), gram, part, parts, word

    def merge(group: pa.Table) -> pa.Table:
        lists, found = defaultdict(list), set()
        for gram, part, parts, word in zip(*(group.column(c).to_pylist() for c in ("gram", "part", "parts", "word"))):
            lists[gram, part, parts].append(word)
        for (_, part, parts), held in lists.items():
            if len(held) > 1:
                found.update(near_words(held, part, parts))
        return pa.Table.from_batches(batched(iter(found), _PAIRS, 10_000), schema=_PAIRS)

    index = words.select("word").mapInArrow(lambda b: batched(entries(b), _ENTRIES, 10_000),
                                            "bucket long, gram string, part int, parts int, word string")
    return index.groupBy("bucket").applyInArrow(merge, "a string, b string").distinct()


def spelling_groups(docs: DataFrame, shortest: int = 5, fewest: int = 3, times: int = 2) -> DataFrame:
    """Every word of `docs` with the usual form of which it may be a variant.

    Returns word, n (occurrences), n_near (words one edit apart), form (the most frequent of these, the first in code-point
    order among equals, if it occurs at least `times` as often as the word; else null), form_n, and root, where
    the forms of forms end (the word itself if it has none).  Documents without words add nothing, repeated
    documents count each, and without any words the result is empty.
    """
    words = stored(word_counts(docs, shortest, fewest), "word-counts")
    pairs = stored(near_pairs(words, shortest), "near-words")
    both = pairs.unionAll(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
    best = both.join(words.withColumnRenamed("word", "b"), "b").groupBy(F.col("a").alias("word")).agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("n")).alias("less"), F.col("b").alias("form"))).alias("best"))
    usual = -F.col("best.less") >= times * F.col("n")
    groups = stored(words.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.form")).alias("form"),
        F.when(usual, -F.col("best.less")).alias("form_n")), "spellings")
    roots = groups.where("form IS NOT NULL").select("word", F.col("form").alias("root"))
    # A chain of forms has at most log2(n) links, and each pass doubles the links that are followed.
    for _ in range(int(groups.agg(F.max("n")).first()[0] or 0).bit_length().bit_length()):
        roots = stored(roots, "roots")
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"))
    return groups.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near",
                                                     "form_n")
