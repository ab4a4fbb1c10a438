"""Near-duplicate documents by one-permutation MinHash.

A document's set is its distinct five-word shingles. Their hashes fall into 128 bins; the smallest
hash of each bin is the signature, and an empty bin takes the value of another bin that it probes
for, in an order that is the same for every document. Two signatures agree in a bin as often as the
sets overlap. Four bins make a band, and documents with an equal band share a bucket: of pairs at
the similarity limit, about 5 in a million share none.

1. Documents with equal sets form a class, so copies never meet again below.
2. Each bucket proposes a star: one member, drawn by hash, with each other member. Pairs grow with
   the bucket's size, not its square. A pair becomes a link where the full sets overlap enough.
3. Linked classes form components. A bucket whose members still lie in several components may hold
   links that its star missed. Its members are joined on their rarest shingles: sets that overlap
   enough share one of the first few, in an order that is the same for all. Text that very many
   documents share comes last in that order, so it brings no pairs together unless it is most of both.

Texts without words have an empty set and are linked with nothing. A null text is empty. Rows that
share a ``doc_id`` count as linked; ids should be unique. Rows with a null id take part, and keep a
null component only if their class has no other id.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.blocks import Fingerprints, scramble, text_blocks, words
from claimscope.llm.components import components
from claimscope.llm.tasks import map_batches
from claimscope.sources.workspace import ensure_checkpoint_dir

SHINGLE = 5
SIMILARITY_PERCENT = 75
BINS = 128
BAND = 4
SLOTS = 1 << 16  # counters for how common shingles are; shingles that share one count as equally common
PARITIES = tuple(f"p{i}" for i in range(16))  # 64 bits each

WORD_BYTES = np.array([b != 0x20 and not 9 <= b <= 13 for b in range(256)])
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
_EMPTY = np.uint64(2**64 - 1)


def shingle_sets(flat: np.ndarray, starts: np.ndarray, size: int = SHINGLE) -> Iterator[np.ndarray]:
    """Sorted hashes of each row's distinct shingles; a row with fewer words has one shingle of all."""
    flat = LOWER[flat]
    first, end, row = words(flat, starts, WORD_BYTES)
    hashes = Fingerprints(Fingerprints(flat).spans(first, end))
    edges = np.searchsorted(row, np.arange(len(starts)))
    for a, b in zip(edges[:-1], edges[1:]):
        at = np.arange(a, max(b - size, a) + 1) if b > a else np.zeros(0, np.int64)
        yield np.unique(hashes.spans(at, np.minimum(at + size, b)))


def signatures(sets: list[np.ndarray], bins: int = BINS) -> np.ndarray:
    """One row of ``bins`` values for each non-empty set."""
    rows = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    hashes = np.concatenate(sets) if sets else np.zeros(0, np.uint64)
    found = np.full(len(sets) * bins, _EMPTY)
    np.minimum.at(found, rows * bins + (hashes % np.uint64(bins)).astype(np.int64), hashes)
    found = found.reshape(len(sets), bins)
    filled, values, attempt = found != _EMPTY, found.copy(), 0
    row, column = np.nonzero(~filled)
    while len(row):
        probe = (scramble(column.astype(np.uint64) + np.uint64(attempt * bins + 1)) % np.uint64(bins)).astype(np.int64)
        hit = filled[row, probe]
        values[row[hit], column[hit]] = found[row[hit], probe[hit]]
        row, column, attempt = row[~hit], column[~hit], attempt + 1
    return values


def bands(values: np.ndarray, size: int = BAND) -> np.ndarray:
    """One hash for each band of ``size`` bins; equal bands at different places differ."""
    out = np.zeros((len(values), values.shape[1] // size), np.uint64) + np.arange(values.shape[1] // size, dtype=np.uint64)
    for k in range(size):
        out = scramble(out * np.uint64(31) + values[:, k::size])
    return out


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, flat, starts in text_blocks(batches):
        sets = list(shingle_sets(flat, starts))
        full = [i for i, s in enumerate(sets) if len(s)]
        found: list[np.ndarray | None] = [None] * len(sets)
        for i, row in zip(full, bands(signatures([sets[i] for i in full])).view(np.int64)):
            found[i] = row
        yield pa.RecordBatch.from_arrays(
            [block.column(0), pa.array([len(s) for s in sets], pa.int64()),
             pa.array([blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None for s in sets], pa.binary()),
             pa.array(found, pa.list_(pa.int64()))], names=["doc_id", "n_shingles", "class", "bands"])


def _sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, flat, starts in text_blocks(batches):
        yield pa.RecordBatch.from_arrays(
            [block.column(0), pa.array([s.tobytes() for s in shingle_sets(flat, starts)], pa.binary())],
            names=["node", "shingles"])


def similar(shared, a, b):
    """Whether sets of sizes ``a`` and ``b`` with ``shared`` common members are near duplicates.

    Takes numbers, arrays and Spark columns alike.
    """
    return 100 * shared >= SIMILARITY_PERCENT * (a + b - shared)


def _confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Keep the pairs whose full sets overlap enough."""
    for batch in batches:
        keep = []
        for x, y in zip(batch.column(2), batch.column(3)):
            x, y = np.frombuffer(x.as_buffer(), np.uint64), np.frombuffer(y.as_buffer(), np.uint64)
            keep.append(bool(similar(len(np.intersect1d(x, y, assume_unique=True)), len(x), len(y))))
        yield batch.select([0, 1]).filter(pa.array(keep, pa.bool_()))


def _linked(pairs: DataFrame, sets: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """Columns ``a`` and ``b`` of the node pairs (a, b) whose full sets overlap enough."""
    side = lambda name: sets.select(F.col("node").alias(name), F.col("shingles").alias(f"{name}_set"))
    return map_batches(pairs.join(side("a"), "a").join(side("b"), "b")
                       .select(F.col(a).alias("a"), F.col(b).alias("b"), "a_set", "b_set"), _confirm, "a long, b long")


def _count_slots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(SLOTS, np.int64)
    for batch in batches:
        for shingles in batch.column(0):
            counts += np.bincount((np.frombuffer(shingles.as_buffer(), np.uint64) % np.uint64(SLOTS)).astype(np.int64), minlength=SLOTS)
    slot = np.flatnonzero(counts)
    yield pa.RecordBatch.from_arrays([pa.array(slot.astype(np.int32)), pa.array(counts[slot])], names=["slot", "n"])


def rarest(shingles: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The rarest shingles of a set, rarest first: one more than may be missing from a near duplicate."""
    n = len(shingles) * (100 - SIMILARITY_PERCENT) // 100 + 1
    return shingles[np.lexsort((shingles, counts[(shingles % np.uint64(SLOTS)).astype(np.int64)]))[:n]]


def parities(shingles: np.ndarray) -> np.ndarray:
    """Whether an odd number of a set's shingles fall on each of 1,024 bits, as 64-bit values.

    Two sets differ in at least as many shingles as their parities do in bits.
    """
    bits = 64 * len(PARITIES)
    odd = np.bincount((shingles >> np.uint64(32)).astype(np.int64) % bits, minlength=bits) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _missed(members: DataFrame, found: DataFrame, sets: DataFrame) -> DataFrame:
    """Links between components that meet in a bucket, as pairs of components."""
    placed = members.join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
    mixed = (placed.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min("component").alias("low"), F.max("component").alias("high"))
             .where("low < high and n > 2"))  # the star has tested both of two
    open_ = placed.join(mixed, "bucket", "left_semi").select("node", "component").distinct().join(sets, "node").checkpoint()
    counts = np.zeros(SLOTS, np.int64)
    for slot, n in map_batches(open_.select("shingles"), _count_slots, "slot int, n long").groupBy("slot").agg(F.sum("n")).collect():
        counts[slot] = n
    shared_counts = sets.sparkSession.sparkContext.broadcast(counts)

    def first_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            full = [np.frombuffer(s.as_buffer(), np.uint64) for s in batch.column(2)]
            first = [rarest(s, shared_counts.value) for s in full]
            rows = np.repeat(np.arange(len(first)), [len(f) for f in first])
            place = np.concatenate([np.arange(len(f)) for f in first] or [rows])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(rows)), batch.column(1).take(pa.array(rows)),
                 pa.array(np.array([len(s) for s in full], np.int64)[rows]), pa.array(place),
                 pa.array(np.concatenate(first or [np.zeros(0, np.uint64)]).view(np.int64)),
                 *(pa.array(column[rows]) for column in np.array([parities(s) for s in full], np.int64).reshape(-1, len(PARITIES)).T)],
                names=["node", "component", "size", "place", "shingle", *PARITIES])

    first = map_batches(open_.select("node", "component", "shingles"), first_shingles,
                        "node long, component long, size long, place long, shingle long, "
                        + ", ".join(f"{p} long" for p in PARITIES)).checkpoint()
    # Of two near duplicates, the smaller shares one of its still fewer rarest shingles.
    fewer = F.floor(F.col("size") * (100 - SIMILARITY_PERCENT) / (100 + SIMILARITY_PERCENT))
    x, y = first.where(F.col("place") <= fewer).alias("x"), first.alias("y")
    size, other = F.col("x.size"), F.col("y.size")
    left = F.least(size - F.col("x.place"), other - F.col("y.place"))  # most that they share from their first common shingle on
    differ = sum(F.bit_count(F.col(f"x.{p}").bitwiseXOR(F.col(f"y.{p}"))) for p in PARITIES)
    most = F.least(left, (size + other - differ) / 2)
    pairs = (x.join(y, "shingle").where("x.component <> y.component and (x.size, x.node) < (y.size, y.node)")
             .where(similar(most, size, other))
             .select(F.col("x.node").alias("a"), F.col("y.node").alias("b"), F.col("x.component").alias("c"), F.col("y.component").alias("d"))
             .distinct())
    return _linked(pairs, open_, "c", "d")


def near_duplicates(docs: DataFrame) -> DataFrame:
    """Return doc_id, n_shingles and component_id, the smallest id among linked documents, for every row.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    described = map_batches(docs, _describe, "doc_id long, n_shingles long, class binary, bands array<long>").checkpoint()
    classes = (described.where("class is not null").groupBy("class")
               .agg(F.min("doc_id").alias("node"), F.first("n_shingles").alias("size"), F.first("bands").alias("bands")))
    held = classes.where("node is not null").select("node", "size", F.explode("bands").alias("bucket"))
    stars = (held.groupBy("bucket").agg(F.count(F.lit(1)).alias("n"), F.min(
        F.struct(F.xxhash64("bucket", "node").alias("draw"), "node", "size")).alias("centre")).where("n > 1"))
    members = held.join(stars.select("bucket", "centre"), "bucket").checkpoint()
    # Sets too unlike in size can't overlap enough, so only the others are fetched.
    size, other = F.col("size"), F.col("centre.size")
    pairs = (members.where("node <> centre.node").where(similar(F.least(size, other), size, other))
             .select(F.least("node", "centre.node").alias("a"), F.greatest("node", "centre.node").alias("b")).distinct())
    wanted = members.select("node").distinct()
    sets = map_batches(docs.join(wanted.withColumnRenamed("node", "doc_id"), "doc_id", "left_semi"), _sets,
                       "node long, shingles binary").checkpoint()
    found = components(_linked(pairs, sets))
    more = components(_missed(members.select("node", "bucket"), found, sets))
    final = (found.unionByName(more).select("node").distinct()
             .join(found, "node", "left").withColumn("component", F.coalesce("component", "node"))
             .join(more.select(F.col("node").alias("component"), F.col("component").alias("lower")), "component", "left")
             .select("node", F.coalesce("lower", "component").alias("component_id")))
    known = classes.select("class", "node").join(final, "node", "left").select(
        "class", F.coalesce("component_id", "node").alias("component_id"))
    return (described.select("doc_id", "n_shingles", "class").join(known, "class", "left")
            .select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")))
