"""Exact removal of long byte strings that stand anywhere else in the corpus.

A *window* is a string of 200 bytes inside one document. Every window holds one anchor: the 64-byte
string in it with the smallest hash. Equal windows have equal anchors at equal places, so equal
windows are only looked for under one anchor. An anchor owns a run of neighbouring windows; the text
they cover is its *piece*.

1. Anchors that occur once are dropped; their windows are unique.
2. A piece that occurs again as a whole repeats in all its windows.
3. The other pieces under repeated anchors are compared by suffix array. Each piece is cut into cells
   of up to 16 neighbouring windows. The bytes that all windows of a cell share become one symbol,
   so a window is 16 symbols long. Equal windows are neighbours in the suffix array.

An anchor with very many different pieces is dealt over several tasks. Each task then reports one row
for each different window, and windows that several tasks report repeat as well.

Null texts are empty; texts under 200 bytes lose nothing. Matches never cross documents. Repeated
rows are documents of their own, so they lose all text of 200 bytes or more. Rows with equal id and
text are treated alike.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.blocks import Fingerprints, text_blocks
from claimscope.llm.suffix_array import suffix_array
from claimscope.llm.tasks import map_batches
from claimscope.sources.workspace import ensure_checkpoint_dir

WINDOW = 200
ANCHOR = 64
CELL = 16
GROUP_PIECES = 4_000  # pieces compared in one call, on average
MAX_PIECES = 20_000  # different pieces of one anchor compared in one call, about


def anchors(flat: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Row, first window, number of windows, place of the anchor after the first window, hash of the
    anchor and hash of the piece, for every anchor of the rows' texts; places count from the row's start."""
    reach = WINDOW - ANCHOR + 1
    if len(flat) < WINDOW:
        return tuple(np.zeros(0, np.uint64 if i > 3 else np.int64) for i in range(6))
    prints = Fingerprints(flat)
    at = np.arange(len(flat) - ANCHOR + 1)
    grams = prints.spans(at, at + ANCHOR)
    low = np.uint64(0xFFFFFFFF)
    ranked = grams & ~low | at.astype(np.uint64)  # the leftmost of equals is the smallest
    padded = np.concatenate([ranked, np.full(-len(ranked) % reach, 2**64 - 1, np.uint64)]).reshape(-1, reach)
    before = np.minimum.accumulate(padded, 1).ravel()
    after = np.minimum.accumulate(padded[:, ::-1], 1)[:, ::-1].ravel()
    n = len(flat) - WINDOW + 1
    chosen = (np.minimum(after[:n], before[reach - 1:reach - 1 + n]) & low).astype(np.int64)
    row = np.searchsorted(starts, np.arange(n), "right") - 1
    inside = np.arange(n) + WINDOW <= starts[row + 1]
    fresh = np.concatenate([[True], (chosen[1:] != chosen[:-1]) | (row[1:] != row[:-1])])
    first = np.flatnonzero(fresh & inside)
    ends = np.flatnonzero(inside & ~np.concatenate([inside[1:] & ~fresh[1:], [False]])) + 1
    return (row[first], first - starts[row[first]], ends - first, chosen[first] - first, grams[chosen[first]],
            prints.spans(first, ends - 1 + WINDOW))


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for block, flat, starts in text_blocks(batches):
        row, at, n, place, gram, piece = anchors(flat, starts)
        key = block.column(0).to_numpy()
        yield pa.RecordBatch.from_arrays(
            [pa.array(key[row]), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int16)),
             pa.array(place.astype(np.int16)), pa.array(gram.view(np.int64)), pa.array(piece.view(np.int64))],
            names=["key", "at", "n", "place", "gram", "piece"])


def _ragged(start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """start[0], start[0]+1, ... for ``length[0]`` numbers, then the same for the next."""
    return np.repeat(start - np.cumsum(length) + length, length) + np.arange(length.sum())


def _equal_windows(flat: np.ndarray, first: np.ndarray, last: np.ndarray, core: np.ndarray, core_end: np.ndarray,
                   core_id: np.ndarray) -> np.ndarray:
    """Starts of windows that occur more than once among the cells, by suffix array.

    A cell's windows start from ``first`` to ``last``; all of them hold the bytes from ``core`` to
    ``core_end``, which are equal for cells with equal ``core_id``.
    """
    cells, left, right = len(first), core - first, last + WINDOW - core_end
    size = left + right + 2
    offset = np.cumsum(size) - size
    text = np.zeros(size.sum(), np.int64)
    text[_ragged(offset, left)] = flat[_ragged(first, left)].astype(np.int64) + cells
    text[offset + left] = core_id + cells + 256
    text[_ragged(offset + left + 1, right)] = flat[_ragged(core_end, right)].astype(np.int64) + cells
    text[offset + size - 1] = cells - 1 - np.arange(cells)  # ends differ, so no prefix runs into the next cell
    start = np.full(len(text), -1)
    n = last - first + 1
    start[_ragged(offset, n)] = _ragged(first, n)
    order = np.array(suffix_array(text.tolist()))
    order = order[start[order] >= 0]
    symbols = text[order[:, None] + np.arange(CELL)]
    same = (symbols[1:] == symbols[:-1]).all(1)
    return start[order[np.concatenate([same, [False]]) | np.concatenate([[False], same])]]


def repeated_windows(flat: np.ndarray, base: np.ndarray, n: np.ndarray, place: np.ndarray) -> np.ndarray:
    """For every byte, whether a window that starts there repeats in another piece (or place) given.

    Pieces stand one after another in ``flat``, from ``base``, with ``n`` windows and the anchor at ``place``.
    """
    prints, repeated = Fingerprints(flat), np.zeros(len(flat), bool)
    low, high = (place - n + 1) // CELL, place // CELL
    count = high - low + 1
    owner, cell = np.repeat(np.arange(len(base)), count), _ragged(low, count)
    anchor = (base + place)[owner]
    first = np.maximum(anchor - cell * CELL - CELL + 1, base[owner])
    last = np.minimum(anchor - cell * CELL, (base + n - 1)[owner])
    core, core_end = anchor - cell * CELL, anchor - cell * CELL - CELL + 1 + WINDOW
    _, core_id, cores = np.unique(prints.spans(core, core_end), return_inverse=True, return_counts=True)
    whole = prints.spans(first, last + WINDOW) ^ (core - first).astype(np.uint64)
    _, one, whole_id, copies = np.unique(whole, return_index=True, return_inverse=True, return_counts=True)
    again = copies[whole_id] > 1  # every window of such a cell repeats
    repeated[_ragged(first[again], (last - first + 1)[again])] = True
    kinds = np.bincount(core_id[one], minlength=len(cores))
    open_ = one[kinds[core_id[one]] > 1]  # one cell of each kind, where a core has several kinds
    if len(open_):
        found = _equal_windows(flat, first[open_], last[open_], core[open_], core_end[open_],
                               np.unique(core_id[open_], return_inverse=True)[1])
        repeated[found] = True
    return repeated


def _compare(group: pa.Table) -> pa.Table:
    """Runs of repeated windows in pieces that occur once; and, for an anchor dealt over several tasks,
    one row for each different window, with its hash (and a place, if it isn't known to repeat)."""
    flat = np.frombuffer(b"".join(group["text"].to_pylist()), np.uint8)
    n, place, at = (group[c].to_numpy().astype(np.int64) for c in ("n", "place", "at"))
    key, single, dealt = group["key"].to_numpy(), group["copies"].to_numpy() == 1, group["parts"][0].as_py() > 1
    size = n + WINDOW - 1
    base = np.cumsum(size) - size
    repeated = repeated_windows(flat, base, n, place)
    repeated[_ragged(base[~single], n[~single])] = True
    window, owner = _ragged(base, n), np.repeat(np.arange(len(n)), n)
    hit = repeated[window]
    keep = hit & single[owner]
    edge = np.flatnonzero(np.diff(np.concatenate([[False], keep, [False]]).astype(np.int8)))
    cut = np.concatenate([edge, np.flatnonzero(keep[1:] & keep[:-1] & (owner[1:] != owner[:-1])).repeat(2) + 1])
    cut.sort()
    a, b = cut[::2], cut[1::2]
    rows = {"key": key[owner[a]], "at": (at[owner] + window - base[owner])[a], "n": b - a}
    columns = {k: pa.array(v, pa.int64()) for k, v in rows.items()} | {"window": pa.nulls(len(a), pa.int64())}
    out = pa.table(columns)
    if dealt:
        hashes, one = np.unique(Fingerprints(flat).spans(window, window + WINDOW), return_index=True)
        known = hit[one]
        out = pa.concat_tables([out, pa.table({
            "key": pa.array(key[owner[one]], pa.int64(), mask=known),
            "at": pa.array((at[owner] + window - base[owner])[one], pa.int64(), mask=known),
            "n": pa.array(np.ones(len(one)), pa.int64()), "window": pa.array(hashes.view(np.int64))})])
    return out


def _cut_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of the pieces listed for each document."""
    for block, flat, starts in text_blocks(batches):
        wanted = block.column(block.schema.get_field_index("pieces"))
        rows = wanted.flatten()
        owner = np.repeat(np.arange(len(wanted)), wanted.value_lengths().to_numpy())
        at, n = (rows.field(c).to_numpy().astype(np.int64) for c in ("at", "n"))
        begin, size = starts[owner] + at, n + WINDOW - 1
        for a in range(0, len(rows), 10_000):
            part = slice(a, a + 10_000)
            ends = np.concatenate([[0], np.cumsum(size[part])]).astype(np.int32)
            text = pa.Array.from_buffers(pa.binary(), len(ends) - 1, [
                None, pa.py_buffer(ends), pa.py_buffer(flat[_ragged(begin[part], size[part])])])
            piece = rows.slice(a, 10_000)
            yield pa.RecordBatch.from_arrays(
                [pa.array(block.column(0).to_numpy()[owner[part]]), *(piece.field(c) for c in PIECE[:-1]), text],
                names=["key", *PIECE])


PIECE = ("at", "n", "place", "copies", "bucket", "part", "parts", "text")


def _remove(batches: Iterator[pa.RecordBatch], characters: bool) -> Iterator[pa.RecordBatch]:
    """Work out what each document loses and what is left of it."""
    for block, flat, starts in text_blocks(batches):
        runs, spans, kept = block.column(block.schema.get_field_index("runs")).to_pylist(), [], []
        for k, (a, b) in enumerate(zip(starts[:-1], starts[1:])):
            raw = flat[a:b]
            if not runs[k]:
                spans.append([])
                kept.append(raw.tobytes())
                continue
            repeated = np.zeros(len(raw), bool)
            for kind in (0, 1, 2):  # repeated anchors, less their pieces that occur once, plus what these repeat
                for run in runs[k]:
                    if run["kind"] == kind:
                        repeated[run["at"]:run["at"] + run["n"]] = kind != 1
            edges = np.diff(np.concatenate([[False], repeated, [False]]).astype(np.int8))
            cover = np.zeros(len(raw) + 1, np.int64)
            np.add.at(cover, np.flatnonzero(edges == 1), 1)
            np.add.at(cover, np.flatnonzero(edges == -1) + WINDOW - 1, -1)
            lost = np.cumsum(cover[:-1]) > 0
            spans.append(np.flatnonzero(np.diff(np.concatenate([[False], lost, [False]]).astype(np.int8))).tolist())
            left = raw[~lost].tobytes()
            kept.append(left.decode(errors="ignore").encode() if characters else left)
        columns = [c for name, c in zip(block.schema.names, block.columns) if name not in ("key", "runs")]
        names = [name for name in block.schema.names if name not in ("key", "runs")]
        yield pa.RecordBatch.from_arrays([*columns, pa.array(spans, pa.list_(pa.int32())), pa.array(kept, pa.binary())],
                                         names=[*names, "repeats", "kept_bytes"])


def remove_repeats(docs: DataFrame, characters: bool = False, max_pieces: int = MAX_PIECES) -> DataFrame:
    """Add ``repeats``, first and end of each removed run of bytes in turn, and ``kept_bytes``, the rest.

    With ``characters``, a character that a cut leaves in part is left out of ``kept_bytes``.
    ``docs`` needs ``doc_id`` and ``text``. Existing columns key, runs, repeats and kept_bytes are dropped.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.drop("key", "runs", "repeats", "kept_bytes")
    keyed = docs.select(F.xxhash64("doc_id", "text").alias("key"), "*")
    # Aggregates that join their own input are stored first: Spark can then split the tasks of an anchor that
    # stands in very many documents.
    found = map_batches(keyed.select("key", "text"), _anchors,
                        "key long, at int, n short, place short, gram long, piece long")
    again = found.groupBy("gram").agg(F.count(F.lit(1)).alias("times")).where("times > 1").select("gram").checkpoint()
    repeated = found.join(again, "gram").checkpoint()
    kinds = repeated.groupBy("gram", "piece").agg(F.count(F.lit(1)).alias("copies"),
                                                  F.min(F.struct("key", "at", "n", "place")).alias("one"))
    mixed = (kinds.groupBy("gram").agg(F.min("copies").alias("least"), F.count(F.lit(1)).alias("kinds"))
             .where("least = 1").drop("least").checkpoint())  # some piece occurs once, so there are several
    pieces = kinds.join(mixed, "gram").select("gram", "one.*", "copies", "kinds").checkpoint()
    groups = max(1, pieces.count() // GROUP_PIECES)
    parts = F.ceil(F.col("kinds") / max_pieces).cast("int")
    dealt = pieces.select(
        "key", "at", "n", "place", "copies", parts.alias("parts"),
        F.when(parts > 1, F.col("gram")).otherwise(F.pmod(F.xxhash64("gram"), F.lit(groups))).alias("bucket"),
        F.when(parts > 1, F.pmod(F.xxhash64("key", "at"), parts)).otherwise(-1).cast("int").alias("part"))
    wanted = dealt.groupBy("key").agg(F.collect_list(F.struct(*PIECE[:-1])).alias("pieces"))
    # Repeated rows share a key; their pieces come twice, but are known to repeat. The join below sorts
    # the same columns by the same key, so Spark moves the texts once for both.
    texts = map_batches(keyed.join(wanted, "key"), _cut_pieces,
                        "key long, at int, n short, place short, copies long, bucket long, part int, parts int, text binary")
    compared = texts.groupBy("bucket", "part").applyInArrow(_compare, "key long, at long, n long, window long")
    settled = (compared.groupBy("window", F.when(F.col("window").isNull(), F.xxhash64("key", "at")).alias("own"))
               .agg(F.count(F.lit(1)).alias("times"), F.collect_list(F.struct("key", "at", "n")).alias("runs"))
               .where("window is null or times > 1").select(F.explode("runs").alias("run")).select("run.*")
               .where("key is not null"))
    run = lambda df, kind: df.select("key", F.struct(
        F.col("at").cast("int").alias("at"), F.col("n").cast("int").alias("n"), F.lit(kind).alias("kind")).alias("run"))
    runs = (run(repeated, 0).unionByName(run(pieces.where("copies = 1"), 1)).unionByName(run(settled, 2))
            .groupBy("key").agg(F.collect_list("run").alias("runs")))
    schema = T.StructType([*docs.schema.fields, T.StructField("repeats", T.ArrayType(T.IntegerType())),
                           T.StructField("kept_bytes", T.BinaryType())])
    return map_batches(keyed.join(runs, "key", "left"), partial(_remove, characters=characters), schema)
