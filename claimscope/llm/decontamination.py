"""Removal of benchmark passages from training documents.

A benchmark item is leaked where ten consecutive words of it stand in a document, in any case and
with any punctuation between them; an item with fewer words must stand there whole. The windows of
all items are hashed into a sorted set that every task receives. Tasks hash the same windows of
their documents, look them up, and compare the words of each hit with the item's own, so that a
hash clash never counts.

A benchmark larger than ``broadcast_bytes`` is handled in parts of at most that size: the documents
pass through one task step per part, each adding its hits to those found so far.

Null or word-free texts have no hits, and null or word-free items are never found. Repeated items
count once per item id; a null id is written as an empty string. Repeated documents are judged alike.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.blocks import Fingerprints, text_blocks, utf8, words
from claimscope.llm.tasks import map_batches

WINDOW = 10
BROADCAST_BYTES = 32 << 20

# Letters and digits of ASCII and every byte of other characters.
WORD_BYTES = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

HITS = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hit_words", T.ArrayType(T.IntegerType())),  # first and end of each run, as word numbers
    T.StructField("hit_bytes", T.ArrayType(T.IntegerType())),  # the same runs as byte positions
    T.StructField("items", T.ArrayType(T.StringType()))])


class ItemWindows:
    """The windows of a set of benchmark items, by length and hash."""

    def __init__(self, items: list[tuple[str, str]], window: int = WINDOW):
        flat, starts = utf8(pa.array([text for _, text in items], pa.large_string()))
        flat = LOWER[flat]
        first, end, row = words(flat, starts, WORD_BYTES)
        hashes = Fingerprints(Fingerprints(flat).spans(first, end))
        self.items: dict[bytes, set[str]] = defaultdict(set)
        found: dict[int, list[np.ndarray]] = defaultdict(list)
        edges = np.searchsorted(row, np.arange(len(items) + 1))
        for (name, _), a, b in zip(items, edges[:-1], edges[1:]):
            if a == b:
                continue
            size = min(window, int(b - a))
            at = np.arange(a, b - size + 1)
            found[size].append(hashes.spans(at, at + size))
            for i in at:
                self.items[joined(flat, first[i:i + size], end[i:i + size])].add(name)
        self.hashes = {size: np.unique(np.concatenate(h)) for size, h in found.items()}


def joined(flat: np.ndarray, first: np.ndarray, end: np.ndarray) -> bytes:
    """Words separated by single spaces."""
    return b" ".join(flat[a:b].tobytes() for a, b in zip(first, end))


def _runs(covered: np.ndarray) -> np.ndarray:
    """First and end of each run of true values, alternating."""
    return np.flatnonzero(np.diff(np.concatenate([[False], covered, [False]]).astype(np.int8)))


def find_hits(flat: np.ndarray, starts: np.ndarray, known: ItemWindows) -> Iterator[tuple[int, np.ndarray, np.ndarray, set]]:
    """For each row: number of words, hit runs as word numbers and as byte positions, and items found."""
    flat = LOWER[flat]
    first, end, row = words(flat, starts, WORD_BYTES)
    hashes = Fingerprints(Fingerprints(flat).spans(first, end))
    covered, items = np.zeros(len(first) + 1, np.int64), defaultdict(set)
    for size, wanted in known.hashes.items():
        at = np.flatnonzero(row[:len(row) - size + 1] == row[size - 1:]) if len(row) >= size else np.zeros(0, np.int64)
        found = hashes.spans(at, at + size)
        near = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
        for i in at[wanted[near] == found]:
            if names := known.items.get(joined(flat, first[i:i + size], end[i:i + size])):
                covered[i] += 1
                covered[i + size] -= 1
                items[int(row[i])] |= names
    hit = np.cumsum(covered[:-1]) > 0
    edges = np.searchsorted(row, np.arange(len(starts)))
    for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
        runs = _runs(hit[a:b])
        cuts = np.empty_like(runs)
        cuts[::2], cuts[1::2] = first[a:b][runs[::2]] - starts[k], end[a:b][runs[1::2] - 1] - starts[k]
        yield int(b - a), runs, cuts, items.get(k, set())


def _merged(old: list[int] | None, new: np.ndarray) -> list[int]:
    """The union of two lists of runs; runs that touch stay separate only if they share no position."""
    if not old:
        return new.tolist()
    runs: list[int] = []
    for a, b in sorted([*zip(old[::2], old[1::2]), *zip(new[::2].tolist(), new[1::2].tolist())]):
        if runs and a <= runs[-1]:
            runs[-1] = max(runs[-1], b)
        else:
            runs += [a, b]
    return runs


def _parts(items: DataFrame, limit: int) -> Iterator[list[tuple[str, str]]]:
    """The items in parts whose windows take at most ``limit`` bytes (one item at least)."""
    part, held = [], 0
    rows = items.select(F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("id"), "text")
    for row in rows.where(F.length("text") > 0).toLocalIterator():
        size = 12 * len(row["text"].encode()) + 100  # each word stands in ten windows
        if part and held + size > limit:
            yield part
            part, held = [], 0
        part.append((row["id"], row["text"]))
        held += size
    yield part


def find_leaks(docs: DataFrame, items: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Add ``leak`` to the documents: their words, the runs that benchmark items cover, and the items.

    ``docs`` needs ``text``; ``items`` needs ``item_id`` and ``text``. An existing column ``leak``
    is replaced.
    """
    docs = docs.drop("leak").withColumn("leak", F.lit(None).cast(HITS))
    spark = docs.sparkSession
    for part in _parts(items, broadcast_bytes):
        known = spark.sparkContext.broadcast(ItemWindows(part))

        def scan(batches: Iterator[pa.RecordBatch], known=known) -> Iterator[pa.RecordBatch]:
            for block, flat, starts in text_blocks(batches):
                old = block.column(block.schema.get_field_index("leak"))
                leaks = []
                for before, (n, runs, cuts, names) in zip(old.to_pylist(), find_hits(flat, starts, known.value)):
                    before = before or {}
                    leaks.append({"n_words": n, "hit_words": _merged(before.get("hit_words"), runs),
                                  "hit_bytes": _merged(before.get("hit_bytes"), cuts),
                                  "items": sorted(names | set(before.get("items") or ()))})
                at = block.schema.get_field_index("leak")
                yield block.set_column(at, block.schema.field(at), pa.array(leaks, old.type))

        docs = map_batches(docs, scan, docs.schema)
    return docs


def remove_leaks(docs: DataFrame, items: DataFrame, broadcast_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """The documents with every leaked run of words cut out of ``text``; other columns stay.

    What stands before and after a cut run is joined by a line break, so that the two sides never
    form a new passage by accident. Documents without a leak are returned unchanged.
    """
    found = find_leaks(docs, items, broadcast_bytes)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            texts = batch.column(at).to_pylist()
            for i, leak in enumerate(batch.column(batch.schema.get_field_index("leak")).to_pylist()):
                if runs := leak["hit_bytes"]:
                    raw = texts[i].encode()
                    kept = [raw[a:b].decode() for a, b in zip([0, *runs[1::2]], [*runs[::2], len(raw)])]
                    texts[i] = "\n".join(part for part in kept if part)
            yield batch.set_column(at, batch.schema.field(at), pa.array(texts, batch.column(at).type))

    return map_batches(found, cut, found.schema).drop("leak")
