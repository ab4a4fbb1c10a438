"""Token ids in compact binary files, in document order.

Ids are written as ranks: the most frequent id of a block is 0, the next 1, and so on, so that
most take one byte. Each rank takes one to four bytes; its length stands in two bits of a control
byte, apart from the rank bytes. Reading looks the lengths up for all control bytes at once.

A file is a sequence of blocks, each followed by a line break. A block holds, little-endian:

    b"RVB1", documents (uint32), ids (uint64), ranked ids (uint32), rank bytes (uint64),
    document ids (int64 each), ids per document (uint32 each), ranked ids (uint32 each),
    control bytes (one for four ids), rank bytes

Files follow each other in name order, and documents ascend by id through them; a null document id
comes first. Spark's own writer commits the files, so a lost task leaves no partial file behind.

A null or empty text has the end id alone. Repeated document ids stay separate documents.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from claimscope.llm.blocks import text_blocks
from claimscope.llm.tasks import map_batches

BLOCK_IDS = 2_000_000
CACHED_WORDS = 700_000
LONGEST_CACHED = 64
SIGNS = b".,;:!?"
LATIN_END = "\u0250"  # letters before it have one form only, so normalising leaves them alone
# First bytes of the combining marks that letters compose with. Some marks compose with the small letter only, so a word
# with marks must be normalised before its case is dropped.
MARKS = (b"\xcc", b"\xcd")

_HEAD = struct.Struct("<4sIQIQ")
_MAGIC = b"RVB1"
_NO_ID = -2**63  # stands for a null document id
# Byte-level BPE writes a byte as a letter: itself if it prints, else the next free one from 256 on.
_PRINTS = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_LETTERS = {b: 256 + i for i, b in enumerate(b for b in range(256) if b not in _PRINTS)}
# Byte lengths of the four ranks that a control byte describes.
_LENGTHS = ((np.arange(256)[:, None] >> np.array([0, 2, 4, 6]) & 3) + 1).astype(np.uint8)
_FOUR = np.arange(4, dtype=np.uint8)


def pack(ranks: np.ndarray) -> tuple[bytes, bytes]:
    """Control bytes and rank bytes of unsigned 32-bit ranks."""
    ranks = ranks.astype("<u4")
    extra = (ranks > 0xFF).astype(np.uint8) + (ranks > 0xFFFF) + (ranks > 0xFFFFFF)
    fours = np.concatenate([extra, np.zeros(-len(extra) % 4, np.uint8)]).reshape(-1, 4)
    control = fours[:, 0] | fours[:, 1] << 2 | fours[:, 2] << 4 | fours[:, 3] << 6
    used = _FOUR <= extra[:, None]
    return control.astype(np.uint8).tobytes(), ranks.view(np.uint8).reshape(-1, 4)[used].tobytes()


def unpack(control: np.ndarray, data: np.ndarray, n: int) -> np.ndarray:
    """The ``n`` ranks behind control bytes and rank bytes."""
    used = _FOUR < _LENGTHS[control].reshape(-1)[:n, None]
    ranks = np.zeros((n, 4), np.uint8)
    ranks[used] = data
    return ranks.view("<u4").ravel()


def write_block(doc_ids: list[int | None], lengths: list[int], ids: np.ndarray) -> bytes:
    """One block of documents whose ids stand one after another in ``ids``."""
    counts = np.bincount(ids) if len(ids) else np.zeros(0, np.int64)
    order = np.argsort(-counts, kind="stable")[:np.count_nonzero(counts)]
    rank = np.zeros(len(counts), np.uint32)
    rank[order] = np.arange(len(order))
    control, data = pack(rank[ids])
    return b"".join([_HEAD.pack(_MAGIC, len(doc_ids), len(ids), len(order), len(data)),
                     np.array([_NO_ID if d is None else d for d in doc_ids], "<i8").tobytes(),
                     np.array(lengths, "<u4").tobytes(), order.astype("<u4").tobytes(), control, data])


def read_blocks(content: bytes, with_ids: bool = True) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray | None]]:
    """Document ids, ids per document, and all ids of each block of a file."""
    at = 0
    while at < len(content):
        magic, docs, n, ranked, size = _HEAD.unpack_from(content, at)
        if magic != _MAGIC:
            raise ValueError(f"no token block at byte {at}")
        parts, at = [], at + _HEAD.size
        for kind, count in (("<i8", docs), ("<u4", docs), ("<u4", ranked), ("u1", -(-n // 4)), ("u1", size)):
            parts.append(np.frombuffer(content, kind, count, at))
            at += parts[-1].nbytes
        doc_ids, lengths, order, control, data = parts
        yield doc_ids, lengths, order[unpack(control, data, n)] if with_ids else None
        at += 1  # the line break


class WordTokenizer:
    """A tokenizer that drops white space, applied word by word with the common words remembered."""

    def __init__(self, definition: str):
        self.definition = definition
        self._tokenizer: Tokenizer | None = None
        self._known: dict[bytes, bytes] = {}

    def __reduce__(self):
        return type(self), (self.definition,)

    def _encode(self, word: bytes) -> bytes:
        if self._tokenizer is None:
            os.environ["TOKENIZERS_PARALLELISM"] = "false"  # tasks share the machine already
            self._tokenizer = Tokenizer.from_str(self.definition)
            self._tokenizer.encode_special_tokens = True  # their names in a text are ordinary text
            self._model = self._tokenizer.model
        text = word.decode()
        if word.isalpha():  # ASCII letters, in lower case already
            ids = [token.id for token in self._model.tokenize(text)]
        elif text.isalpha() and max(text) < LATIN_END and text == text.lower():
            # Nothing to normalise or split: the merges alone decide.
            ids = [token.id for token in self._model.tokenize(word.decode("latin-1").translate(_LETTERS))]
        else:
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        return array("I", ids).tobytes()

    def _look_up(self, word: bytes) -> bytes:
        if (ids := self._known.get(word)) is None:
            ids = self._encode(word)
            if len(word) <= LONGEST_CACHED:
                self._known[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        """Ids of a UTF-8 text as little-endian unsigned 32-bit integers."""
        known = self._known
        if any(lead in text for lead in MARKS):
            words = [word if any(lead in word for lead in MARKS) else word.lower() for word in text.split()]
        else:
            words = text.lower().split()  # ASCII only: case is no matter, and no token spans white space
        encoded = list(map(known.get, words))
        if None in encoded:
            if len(known) > CACHED_WORDS:
                known.clear()
            for i in [i for i, ids in enumerate(encoded) if ids is None]:
                word = words[i]
                if word[-1] in SIGNS and word[-2:-1].isalnum():  # a sign that ends a word is a token of its own
                    encoded[i] = self._look_up(word[:-1]) + self._look_up(word[-1:])
                else:
                    encoded[i] = self._look_up(word)
        return b"".join(encoded)


def write_tokens(docs: DataFrame, path: str, definition: str, end_id: int, block_ids: int = BLOCK_IDS) -> None:
    """Encode ``text`` of all documents and write the ids in ascending ``doc_id`` order to a new folder.

    ``definition`` is the JSON text of a tokenizer that drops white space; ``end_id`` closes each document.
    """
    coder = docs.sparkSession.sparkContext.broadcast(WordTokenizer(definition))
    end = np.array([end_id], "<u4").tobytes()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_ids, found = [], []
        def block() -> pa.RecordBatch:
            raw = write_block(doc_ids, [len(f) // 4 for f in found], np.frombuffer(b"".join(found), "<u4"))
            return pa.RecordBatch.from_arrays([pa.array([raw], pa.binary())], names=["block"])
        held = 0
        for part, flat, starts in text_blocks(batches):
            doc_ids += part.column(part.schema.get_field_index("doc_id")).to_pylist()
            raw = flat.tobytes()
            found += [coder.value.encode(raw[a:b]) + end for a, b in zip(starts[:-1], starts[1:])]
            held += sum(len(f) // 4 for f in found[-part.num_rows:])
            if held >= block_ids:
                yield block()
                doc_ids, found, held = [], [], 0
        if doc_ids:
            yield block()

    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    (map_batches(ordered, encode, "block binary").select(F.col("block").cast("string"))
     .write.option("lineSep", "\n").text(path))


def _read(spark: SparkSession, path: str, schema: str, rows) -> DataFrame:
    """``rows(file name, content)`` of every token file."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, content in zip(batch.column(0).to_pylist(), batch.column(1)):
                yield from rows(name.rpartition("/")[2], content.as_buffer())

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return map_batches(files, read, schema)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Documents of a folder of token files: doc_id, ids (little-endian unsigned 32-bit integers),
    the file, and the number of ids in the file before the document."""
    def rows(name: str, content) -> Iterator[pa.RecordBatch]:
        before = 0
        for doc_ids, lengths, ids in read_blocks(content):
            ends = np.cumsum(lengths, dtype=np.int64)
            offsets = np.concatenate([[0], ends]) * 4
            raw = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(doc_ids),
                                                   [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))])
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc_ids, mask=doc_ids == _NO_ID), raw.cast(pa.binary()), pa.array([name] * len(doc_ids)),
                 pa.array(before + ends - lengths)], names=["doc_id", "ids", "file", "start_in_file"])
            before += int(lengths.sum())

    return _read(spark, path, "doc_id long, ids binary, file string, start_in_file long", rows)


def file_starts(spark: SparkSession, path: str) -> DataFrame:
    """Number of ids in all files before each file, from the block headers alone."""
    def rows(name: str, content) -> Iterator[pa.RecordBatch]:
        total = sum(int(lengths.sum()) for _, lengths, _ in read_blocks(content, with_ids=False))
        yield pa.RecordBatch.from_arrays([pa.array([name]), pa.array([total])], names=["file", "total"])

    before = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)  # one row for each file
    return _read(spark, path, "file string, total long", rows).select(
        "file", F.coalesce(F.sum("total").over(before), F.lit(0)).alias("file_start"))
