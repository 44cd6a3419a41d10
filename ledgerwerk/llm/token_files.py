"""Write documents as token-id files with Elias-Fano document boundaries, and read them back.

A file holds a run of documents in ascending doc_id order:

    magic "EFTOKENS", version and id width (1 byte each), number of leading null doc_ids (u32),
    smallest doc_id (i64), number of ids (u64),
    doc_ids less the smallest, then the end of each document: both Elias-Fano coded,
    the concatenated ids, little-endian.

No table of 64-bit offsets is kept: `TokenFile.span` finds a document's ids by select.
"""

from __future__ import annotations

import array
import json
import os
import re
import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerwerk.llm.elias_fano import EliasFano
from ledgerwerk.llm.store import shared_folder, stored, table
from ledgerwerk.llm.words import batched, rows

MAGIC = b"EFTOKENS"
_HEAD = struct.Struct("<8sBBIqQ")
#: Ids in one file, after which the next begins.  A single longer document still stays whole.
IDS_PER_FILE = 16_000_000
#: Text pieces a task remembers before it starts anew; bounds its memory at roughly 300 MB.
PIECE_LIMIT = 700_000

_RUN_OF_SPACES = re.compile(r" (?=\s|$)")
_WORD_STARTS = re.compile(r"(?= \S)")


class TokenIds:
    """Ids of whole texts as little-endian u32 bytes, equal to `Tokenizer.encode(...).ids`.

    A byte-level BPE tokenizer with the usual split pattern never merges across the space
    before a word, so each distinct word is encoded once and then looked up.  Texts that
    hold one of the tokenizer's special strings, and tokenizers of another kind, are
    encoded whole.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        split = spec.get("pre_tokenizer") or {}
        self.by_word = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                        and not split.get("add_prefix_space") and not spec.get("normalizer"))
        self.special = [t["content"] for t in spec.get("added_tokens", [])]
        self.pieces = _Pieces(self.encode)
        self.after_space = _AfterSpace(self.pieces)

    def encode(self, text: str) -> bytes:
        return array.array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def __call__(self, text: str) -> bytes:
        if not self.by_word or any(s in text for s in self.special):
            return self.encode(text)
        if _RUN_OF_SPACES.search(text):
            return b"".join(map(self.pieces.__getitem__, _WORD_STARTS.split(text)))
        first, *rest = text.split(" ")
        return self.pieces[first] + b"".join(map(self.after_space.__getitem__, rest))


@lru_cache(maxsize=1)
def token_ids(path: str) -> TokenIds:
    """The encoder of a tokenizer file, kept with its known words while a Python worker lives."""
    return TokenIds(path)


class _Pieces(dict):
    def __init__(self, encode):
        super().__init__({"": b""})
        self.encode = encode

    def __missing__(self, piece: str) -> bytes:
        if len(self) > PIECE_LIMIT:
            self.clear()
            self[""] = b""
        value = self[piece] = self.make(piece)
        return value

    def make(self, piece: str) -> bytes:
        head, newline, tail = piece.partition("\n")
        if newline and head and tail and not head[-1].isspace() and not tail[0].isspace():
            return self[head] + self[newline] + self[tail]
        if piece[-1] in ".,;:!?" and piece[-2:-1].isalpha():
            return self[piece[:-1]] + self[piece[-1]]
        return self.encode(piece)


class _AfterSpace(dict):
    """Ids of a word with the space before it, by the word alone."""

    def __init__(self, pieces: _Pieces):
        super().__init__()
        self.pieces = pieces

    def __missing__(self, word: str) -> bytes:
        if len(self) > PIECE_LIMIT:
            self.clear()
        value = self[word] = self.pieces.make(" " + word)
        return value


class TokenFile:
    """One token file, read into memory."""

    def __init__(self, data: bytes):
        magic, version, width, self.n_null, self.base, n_ids = _HEAD.unpack_from(data)
        if magic != MAGIC or version != 1:
            raise ValueError("not a token file")
        view = memoryview(data)
        self.doc_ids, used = EliasFano.from_bytes(view[_HEAD.size:])
        at = _HEAD.size + used
        self.ends, used = EliasFano.from_bytes(view[at:])
        self.ids = np.frombuffer(data, f"<u{width}", n_ids, at + used)

    def __len__(self) -> int:
        return self.ends.count

    def span(self, index: int) -> np.ndarray:
        """The ids of the document at `index`, found by select."""
        return self.ids[self.ends[index - 1] if index else 0: self.ends[index]]

    def documents(self) -> Iterator[tuple[int | None, np.ndarray]]:
        """(doc_id, ids) of every document in order."""
        names = [None] * self.n_null + (self.doc_ids.values().astype(np.int64) + self.base).tolist()
        start = 0
        for doc_id, end in zip(names, self.ends.values().tolist()):
            yield doc_id, self.ids[start:end]
            start = end


def file_bytes(doc_ids: list[int | None], ids: list[bytes]) -> bytes:
    """A token file of documents sorted by doc_id, nulls first; `ids` are u32 bytes."""
    known = np.array([d for d in doc_ids if d is not None], dtype=np.int64)
    base = int(known[0]) if len(known) else 0
    joined = np.frombuffer(b"".join(ids), "<u4")
    width = 2 if not len(joined) or joined.max() < 2**16 else 4
    ends = np.cumsum([len(i) // 4 for i in ids], dtype=np.uint64)
    return b"".join((_HEAD.pack(MAGIC, 1, width, len(doc_ids) - len(known), base, len(joined)),
                     EliasFano.encode((known - base).astype(np.uint64)).to_bytes(),
                     EliasFano.encode(ends).to_bytes(), joined.astype(f"<u{width}").tobytes()))


def _open(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(re.sub(r"^file:/(?!/)", "file:///", uri))


_FILES = pa.schema([("part", pa.int64()), ("number", pa.int64()), ("file", pa.string()), ("n_docs", pa.int64()),
                    ("n_ids", pa.int64())])


def write_token_files(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 0,
                      ids_per_file: int = IDS_PER_FILE) -> DataFrame:
    """Encode every text of `docs` (doc_id, text), append `end_id` and write the ids to files in `folder`.

    Returns one row per file, in corpus order by (part, number), with the ids `start` before it.
    A null text counts as empty, null doc_ids come first, and rows with one doc_id stay side by side.
    Each attempt of a task writes under names of its own and only the finished attempt's files
    are listed, so lost executors leave at most unlisted files.  `folder` must be reachable
    from all executors and in a file system that pyarrow opens.
    """
    end = array.array("I", [end_id]).tobytes()

    def write(batches):
        encode, (store, root) = token_ids(tokenizer), _open(folder)
        store.create_dir(root, recursive=True)
        part, doc_ids, ids, size, number = TaskContext.get().partitionId(), [], [], 0, 0

        def flush():
            name = f"{part:06d}-{number:06d}-{uuid.uuid4().hex}.eft"
            with store.open_output_stream(f"{root}/{name}") as out:
                out.write(file_bytes(doc_ids, ids))
            return part, number, name, len(doc_ids), size

        for doc_id, text in rows(batches, "doc_id", "text"):
            got = encode(text or "") + end
            if ids and size + len(got) // 4 > ids_per_file:
                yield flush()
                doc_ids, ids, size, number = [], [], 0, number + 1
            doc_ids.append(doc_id)
            ids.append(got)
            size += len(got) // 4
        if ids:
            yield flush()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    files = stored(ordered.mapInArrow(lambda b: batched(write(b), _FILES), "part long, number long, file string, "
                                      "n_docs long, n_ids long"), "token-file-list")
    before = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    return files.withColumn("start", F.coalesce(F.sum("n_ids").over(before), F.lit(0)))


_DIGEST = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()),
                     ("ids_crc32", pa.int64())])


def read_token_files(files: DataFrame, folder: str) -> DataFrame:
    """Per document of the listed files: where its ids start in the corpus, their number and checksum."""
    def read(batches):
        store, root = _open(folder)
        for name, start in rows(batches, "file", "start"):
            with store.open_input_file(f"{root}/{name}") as f:
                data = TokenFile(f.read())
            for doc_id, ids in data.documents():
                yield doc_id, start, len(ids), zlib.crc32(ids.astype("<u4").tobytes())
                start += len(ids)

    # The number is given, since the rows are so small that adaptive execution would join all partitions into one.
    spread = files.select("file", "start").repartition(max(files.count(), 1))
    return spread.mapInArrow(lambda b: batched(read(b), _DIGEST),
                             "doc_id long, start long, n_tokens long, ids_crc32 long")


def encoded_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Write `docs` as token files to a new shared folder and return what reading them back gives."""
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    folder = shared_folder(docs.sparkSession, "token-files")
    return read_token_files(write_token_files(docs, tokenizer, folder), folder)


def documents_to_token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents as token ids: doc_id, start, n_tokens and ids_crc32 as read from the written files."""
    return encoded_documents(table(spark, data_dir, "documents"))
