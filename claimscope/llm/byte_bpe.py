"""Byte-level BPE with sentencepiece: a rank file becomes a model, texts become ids and back.

A rank file lists byte strings with their merge rank. ``piece_model`` writes them as a sentencepiece
BPE model: every byte stands for one letter of its own, a piece's score is its rank below zero, and
the normaliser changes nothing. The best-scored merge is then always the lowest rank, which is how
byte-level BPE merges, so ids equal ranks. Texts are split by a pattern first and each part is
encoded by itself.

A null text is empty and has no ids.
"""

from __future__ import annotations

import base64
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import regex
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from claimscope.llm.blocks import text_blocks
from claimscope.llm.tasks import map_batches

# Splits English contractions, words, numbers and other signs, each with one space before it, and white space.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

CACHED_PARTS = 200_000  # some 200 bytes each, in every Python process
LONGEST_CACHED = 64

_LETTERS = {b: chr(0x100 + b) for b in range(256)}  # one letter for each byte


def read_ranks(lines: Iterable[str]) -> list[bytes]:
    """The byte strings of a rank file in rank order; ranks must run from 0 without gaps."""
    pairs = [line.split() for line in lines if line.strip()]
    ranked = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(ranked) != list(range(len(pairs))):
        raise ValueError("ranks have gaps or repeat")
    return [ranked[i] for i in range(len(ranked))]


def _varint(n: int) -> bytes:
    out = bytearray()
    while n > 127:
        out.append(n & 127 | 128)
        n >>= 7
    return bytes([*out, n])


def _field(number: int, value: bytes | int | float) -> bytes:
    """One protocol-buffer field: an integer, a 32-bit float, or bytes with their length."""
    if isinstance(value, float):
        return _varint(number << 3 | 5) + struct.pack("<f", value)
    if isinstance(value, int):
        return _varint(number << 3) + _varint(value)
    return _varint(number << 3 | 2) + _varint(len(value)) + value


def piece_model(tokens: list[bytes]) -> bytes:
    """A serialised sentencepiece BPE model whose piece ids are the positions in ``tokens``."""
    normal, unknown, bpe = 1, 2, 2
    pieces = [_field(1, _field(1, token.decode("latin-1").translate(_LETTERS).encode()) + _field(2, float(-rank))
                     + _field(3, normal)) for rank, token in enumerate(tokens)]
    pieces.append(_field(1, _field(1, b"<unk>") + _field(2, 0.0) + _field(3, unknown)))
    trainer = _field(3, bpe) + _field(4, len(pieces)) + _field(40, len(tokens))
    identity = _field(1, b"identity") + _field(3, 0) + _field(4, 0) + _field(5, 0)
    return b"".join(pieces) + _field(2, trainer) + _field(3, identity)


class ByteBpe:
    """Encodes and decodes texts; travels to tasks as its token list."""

    def __init__(self, tokens: list[bytes], pattern: str = SPLIT):
        self.tokens, self.pattern = tokens, pattern
        self._known: dict[str, bytes] = {}

    def __reduce__(self):
        return type(self), (self.tokens, self.pattern)

    @cached_property
    def _model(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=piece_model(self.tokens))

    @cached_property
    def _split(self) -> regex.Pattern:
        return regex.compile(self.pattern)

    @cached_property
    def _bytes(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and where each token starts, with the end."""
        return (np.frombuffer(b"".join(self.tokens), np.uint8),
                np.concatenate([[0], np.cumsum([len(token) for token in self.tokens])]))

    def encode(self, text: str | None) -> np.ndarray:
        """Token ids of the whole text."""
        parts = self._split.findall(text or "")
        encoded = list(map(self._known.get, parts))
        if None in encoded:
            if len(self._known) > CACHED_PARTS:
                self._known.clear()
            missing = [i for i, ids in enumerate(encoded) if ids is None]
            new = list({parts[i] for i in missing})
            letters = [part.encode().decode("latin-1").translate(_LETTERS) for part in new]
            found = {part: array("i", ids).tobytes() for part, ids in zip(new, self._model.encode(letters, num_threads=1))}
            for i in missing:
                encoded[i] = found[parts[i]]
            self._known.update((part, ids) for part, ids in found.items() if len(part) <= LONGEST_CACHED)
        return np.frombuffer(b"".join(encoded), np.int32)

    def decode(self, ids: np.ndarray) -> bytes:
        """The bytes that the ids stand for."""
        flat, starts = self._bytes
        begin, size = starts[ids], starts[ids + 1] - starts[ids]
        at = np.repeat(begin - np.cumsum(size) + size, size) + np.arange(size.sum())
        return flat[at].tobytes()


def encode_texts(docs: DataFrame, tokens: list[bytes], pattern: str = SPLIT) -> DataFrame:
    """Add ``ids`` (array of int) and ``decoded`` (the bytes that the ids stand for) to documents with ``text``.

    Existing columns of these names are replaced.
    """
    docs = docs.drop("ids", "decoded")
    coder = docs.sparkSession.sparkContext.broadcast(ByteBpe(tokens, pattern))
    schema = T.StructType([*docs.schema.fields, T.StructField("ids", T.ArrayType(T.IntegerType())),
                           T.StructField("decoded", T.BinaryType())])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, _, _ in text_blocks(batches):
            texts = block.column(block.schema.get_field_index("text")).to_pylist()
            ids = [coder.value.encode(text) for text in texts]
            ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
            columns = [*block.columns, pa.ListArray.from_arrays(ends, np.concatenate(ids)),
                       pa.array([coder.value.decode(i) for i in ids], pa.binary())]
            yield pa.RecordBatch.from_arrays(columns, names=[*block.schema.names, "ids", "decoded"])

    return map_batches(docs, encode, schema)
