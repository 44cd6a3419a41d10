"""Count greedy word pieces in linear time, without building the pieces.

The vocabulary is a trie with failure links.  When no longer piece can match, the link
leads to the node for what is left of the text after the pieces that are then certain,
and the node knows how many those are.  Each byte is thus read once.
"""

from __future__ import annotations

import base64
import os
from collections import deque
from collections.abc import Iterable
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerwerk.llm.store import table
from ledgerwerk.llm.words import WORD_TABLE_LIMIT, batched, rows

ROOT, NONE = 0, -1


class PieceCounter(dict):
    """Number of greedy longest-match pieces of a word, remembered per distinct word.

    `mark` goes before each word, as in vocabularies whose word-initial pieces begin with it.
    A word that the vocabulary can't cover counts as one unknown piece.
    """

    def __init__(self, vocabulary: Iterable[bytes], mark: bytes = b" "):
        super().__init__()
        self.mark, self.next = mark, [{}]
        whole = [False]
        for piece in vocabulary:
            node = ROOT
            for byte in piece:
                if byte not in self.next[node]:
                    self.next[node][byte] = len(self.next)
                    self.next.append({})
                    whole.append(False)
                node = self.next[node][byte]
            whole[node] = node != ROOT
        self.link, self.popped = [NONE] * len(self.next), [0] * len(self.next)
        queue = deque([ROOT])
        while queue:
            parent = queue.popleft()
            for byte, node in self.next[parent].items():
                queue.append(node)
                if whole[node]:
                    self.link[node], self.popped[node] = ROOT, 1
                    continue
                left, popped = self.link[parent], self.popped[parent]
                while left != NONE and byte not in self.next[left]:
                    popped += self.popped[left]
                    left = self.link[left]
                if left != NONE:
                    self.link[node], self.popped[node] = self.next[left][byte], popped

    def __missing__(self, word: bytes) -> int:
        if len(self) >= WORD_TABLE_LIMIT:
            self.clear()
        value = self[word] = self.count(self.mark + word)
        return value

    def count(self, text: bytes) -> int:
        node, pieces = ROOT, 0
        for byte in text:
            while byte not in self.next[node]:
                pieces += self.popped[node]
                node = self.link[node]
                if node == NONE:
                    return 1
            node = self.next[node][byte]
        while node != ROOT:
            pieces += self.popped[node]
            node = self.link[node]
            if node == NONE:
                return 1
        return pieces


@lru_cache(maxsize=1)
def counter_of(path: str) -> PieceCounter:
    """The automaton of a rank file (a base64 piece and its rank per line), built once per Python worker."""
    with open(path, "rb") as f:
        return PieceCounter(base64.b64decode(line.split()[0]) for line in f if line.strip())


_COUNTS = pa.schema([("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_pieces", pa.int64())])


def piece_counts(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Words and greedy word pieces of every text; zero for null and empty texts.

    Words are the runs between ASCII white space.  `vocabulary` is a rank file that all executors have.
    """
    def count(batches):
        pieces = counter_of(vocabulary)
        for doc_id, text in rows(batches, "doc_id", "text"):
            words = (text or b"").split()
            yield doc_id, len(words), sum(map(pieces.__getitem__, words))

    return docs.select("doc_id", F.col("text").cast("binary").alias("text")).mapInArrow(
        lambda b: batched(count(b), _COUNTS), "doc_id long, n_words long, n_pieces long")


def document_piece_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's length in words and greedy word pieces of the 50k byte vocabulary."""
    return piece_counts(table(spark, data_dir, "documents"),
                        os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
