"""Arrow text columns as flat byte arrays, and fingerprints of spans inside them.

Python stages get Arrow record batches of any size. ``text_blocks`` cuts them into blocks of
half a megabyte of text, so that the arrays derived from a block (about 50 bytes per text byte)
stay small however Spark sized its batches. A single very long text is a block of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 19
LONG, PRIME = 512, 2**31 - 1

_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_CODES = np.random.default_rng(7).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def utf8(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column in one array, and each row's start plus the end; null is empty."""
    column = column.cast(pa.binary() if pa.types.is_string(column.type) else pa.large_binary())
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = column.buffers()
    starts = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    flat = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return flat[starts[0]:starts[-1]], starts - starts[0]


def text_blocks(batches: Iterator[pa.RecordBatch], column: str = "text",
                limit: int = BLOCK_BYTES) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    """Slices of the batches holding up to ``limit`` text bytes (one row at least), with their bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        flat, starts = utf8(batch.column(batch.schema.get_field_index(column)))
        row = 0
        while row < batch.num_rows:
            end = max(row + 1, int(np.searchsorted(starts, starts[row] + limit, "right")) - 1)
            yield batch.slice(row, end - row), flat[starts[row]:starts[end]], starts[row:end + 1] - starts[row]
            row = end


def scramble(h: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over the whole word."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xA0761D6478BD642F)
    return h ^ (h >> np.uint64(32))


def _grown(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_powers[0]) <= n:
        size = max(1 << 16, 1 << int(n).bit_length())
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def _powers_of(base: int, n: int) -> np.ndarray:
    """1, base, base**2, ... modulo the prime."""
    powers = np.ones(1, np.uint64)
    while len(powers) < n:
        powers = np.concatenate([powers, powers * np.uint64(pow(base, len(powers), PRIME)) % np.uint64(PRIME)])
    return powers[:n]


class Fingerprints:
    """64-bit fingerprints of any span of a sequence, each in constant time.

    The sequence holds bytes or 64-bit values. Equal spans have equal fingerprints wherever they
    stand, also in other sequences. Sums modulo a power of two are fast, but long spans of certain
    patterns (Thue-Morse words) collide in them for any base, so spans of LONG and more add a sum
    modulo a prime.
    """

    def __init__(self, sequence: np.ndarray):
        self._codes = codes = _CODES[sequence] if sequence.dtype == np.uint8 else sequence
        self._prime_sums: np.ndarray | None = None
        power, self._inverse = _grown(len(codes))
        self._sums = np.zeros(len(codes) + 1, np.uint64)
        np.cumsum(codes * power[:len(codes)], out=self._sums[1:])

    def spans(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        found = scramble((self._sums[end] - self._sums[start]) * self._inverse[start])
        long = np.flatnonzero(end - start >= LONG)
        if len(long):
            found[long] = scramble(found[long] ^ scramble(self._modulo_prime(start[long], end[long])))
        return found

    def _modulo_prime(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        prime, n = np.uint64(PRIME), len(self._codes)
        if self._prime_sums is None:
            self._prime_sums = np.zeros(n + 1, np.uint64)
            np.cumsum(self._codes % prime * _powers_of(_BASE % PRIME, n) % prime, out=self._prime_sums[1:])
            self._prime_inverse = _powers_of(pow(_BASE, -1, PRIME), n)
        return (self._prime_sums[end] - self._prime_sums[start]) % prime * self._prime_inverse[start] % prime


def words(flat: np.ndarray, starts: np.ndarray, is_word: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of each maximal run of word bytes inside one row, and the row it is in.

    ``is_word`` tells for each of the 256 byte values whether it belongs to words.
    """
    inside = is_word[flat]
    edge = np.zeros(len(flat) + 1, bool)
    edge[starts] = True
    before = np.concatenate([[False], inside[:-1]]) if len(flat) else inside
    after = np.concatenate([inside[1:], [False]]) if len(flat) else inside
    first = np.flatnonzero(inside & (~before | edge[:-1]))
    end = np.flatnonzero(inside & (~after | edge[1:])) + 1
    return first, end, np.searchsorted(starts, first, "right") - 1
