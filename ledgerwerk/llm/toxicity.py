"""Toxicity by compression distance: text that a dictionary of toxic language shortens is suspect.

Two Zstandard dictionaries are trained on labelled documents: one on ordinary text, one on
the words by which toxic documents differ.  A document is cut into short windows, and
each is compressed with the ordinary dictionary alone and with both.  Ordinary speech is
covered either way, so only toxic wording makes a difference.  The thresholds on the
largest and the mean saving are calibrated on labelled documents kept out of the dictionaries.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import zstandard as zstd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.llm.store import table
from ledgerwerk.llm.words import batched, rows

#: Labelled documents per class that training reads at most.
SAMPLE_PER_CLASS = 3_000
WINDOW, STEP = 64, 48
ORDINARY_BYTES, TOXIC_BYTES = 12_000, 3_000
_WORD = re.compile(rb"[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


@dataclass(frozen=True)
class ToxicityModel:
    """Both dictionaries and the weights of (bias, largest saving, mean saving)."""

    ordinary: bytes
    toxic: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def compressors(self) -> tuple[zstd.ZstdCompressor, zstd.ZstdCompressor]:
        plain = zstd.ZstdCompressionParameters(compression_level=1, min_match=5, strategy=zstd.STRATEGY_DFAST,
                                               write_content_size=False, write_checksum=False, write_dict_id=False)
        return tuple(zstd.ZstdCompressor(compression_params=plain, dict_data=zstd.ZstdCompressionDict(
            d, dict_type=zstd.DICT_TYPE_RAWCONTENT)) for d in (self.ordinary, self.toxic + self.ordinary))


def savings(text: bytes, without, with_toxic) -> tuple[float, float]:
    """The largest saving of any window and the mean saving per window, in bytes."""
    text = text.lower()
    saved = [len(without(w)) - len(with_toxic(w))
             for w in (text[i:i + WINDOW] for i in range(0, max(len(text) - WINDOW + STEP, 1), STEP))]
    return float(max(saved)), sum(s for s in saved if s > 0) / len(saved)


def toxic_wording(toxic: list[bytes], ordinary: list[bytes], least_contexts: int = 5, ratio: float = 20) -> list[bytes]:
    """Per toxic document, its words that are `ratio` times as common in toxic documents as in ordinary ones.

    A word must also stand between `least_contexts` different pairs of neighbours, so that copies
    of one document don't make its own rare words look typical.
    """
    contexts, split = defaultdict(set), [_WORD.findall(text.lower()) for text in toxic]
    rare = Counter(w for text in ordinary for w in set(_WORD.findall(text.lower())))
    often = Counter(w for words in split for w in set(words))
    for words in split:
        for before, word, after in zip([b"", *words], words, [*words[1:], b""]):
            contexts[word].add((before, after))
    typical = {w for w, n in often.items() if len(contexts[w]) >= least_contexts
               and n / len(toxic) > ratio * (rare[w] + 0.5) / (len(ordinary) + 1)}
    return [b" " + b" ".join(kept) + b" " for words in split if (kept := [w for w in words if w in typical])]


def _dictionary(samples: list[bytes], size: int) -> bytes:
    """The content of a trained dictionary, or the samples themselves if they are too few to train on."""
    try:
        return zstd.train_dictionary(size + 300, samples).as_bytes()[-size:]
    except zstd.ZstdError:
        return b"".join(samples)[-size:] or b" " * 8


def train(samples: list[tuple[bytes, int]]) -> ToxicityModel:
    """A model from (text, 1 if toxic) pairs; two thirds make the dictionaries, the rest calibrates."""
    fit = [s for i, s in enumerate(samples) if i % 3]
    held = [s for i, s in enumerate(samples) if not i % 3]
    ordinary, toxic = ([t for t, y in fit if y == label] for label in (0, 1))
    model = ToxicityModel(_dictionary([t.lower() for t in ordinary], ORDINARY_BYTES),
                          _dictionary(toxic_wording(toxic, ordinary), TOXIC_BYTES))
    a, b = (c.compress for c in model.compressors())
    x = np.array([(1.0, *savings(t, a, b)) for t, _ in held]).reshape(-1, 3)
    return ToxicityModel(model.ordinary, model.toxic, _calibrate(x, np.array([y for _, y in held], dtype=float)))


def _calibrate(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps, with a slight pull to zero."""
    w = np.zeros(3)
    for _ in range(30 if len(y) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(3)
        w += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * w)
    return tuple(float(v) for v in w)


_SCORES = pa.schema([("doc_id", pa.int64()), ("score", pa.float64())])


def toxicity_scores(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """doc_id and score (0 to 1) of every row; a null text counts as empty."""
    def score(batches):
        a, b = (c.compress for c in model.compressors())
        bias, largest, mean = model.weights
        for doc_id, text in rows(batches, "doc_id", "text"):
            top, average = savings(text or b"", a, b)
            yield doc_id, 1 / (1 + math.exp(-max(-30.0, min(30.0, bias + largest * top + mean * average))))

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda b: batched(score(b), _SCORES), "doc_id long, score double")


def held_out(doc_id: Column | str = "doc_id") -> Column:
    """True for the fifth of documents whose labels no model may see."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % 5 == 0


def train_from_labels(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> ToxicityModel:
    """Train on at most `per_class` labelled documents of each class, chosen by a hash of doc_id.

    Rows with a null label or text, and those that `held_out` names, are never read.
    """
    known = labels.where(~held_out()).select("doc_id", "toxic")
    order = F.xxhash64("doc_id")
    chosen = [known.where(F.col("toxic") == label).orderBy(order, "doc_id").limit(per_class) for label in (0, 1)]
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text")).where("text IS NOT NULL")
    found = texts.join(chosen[0].unionAll(chosen[1]), "doc_id").select("doc_id", "text", "toxic").collect()
    return train([(bytes(r.text), r.toxic) for r in sorted(found, key=lambda r: (r.doc_id * 2654435761 % 2**32, r.doc_id))])


def score_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its toxicity score, learned from the labelled documents outside the held-out fifth."""
    docs = table(spark, data_dir, "documents")
    scores = toxicity_scores(docs, train_from_labels(docs, table(spark, data_dir, "labels")))
    return scores.select("doc_id", F.coalesce(held_out(), F.lit(False)).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
