"""Short codes for vectors: each part of a vector is replaced by its nearest codebook entry.

Vectors become whole numbers, so that codes are the same on every run and however Spark deals the
rows. Each part position has its own codebook, refined by ball k-means, which gives exactly what
comparing every part with every entry would:

* the parts given to an entry lie in a ball around it; only entries closer than twice the ball's
  radius are its neighbours;
* a part closer to its entry than half the way to the nearest neighbour is in the stable core, and
  keeps its entry without further work;
* the others lie in rings bounded by half the way to each neighbour, and are compared only with the
  neighbours up to their ring.

Every pass writes the vectors with their current entries, since the next one starts from them, and
beside them what the new codebooks need: one row of sums for each Spark partition. Only those sums,
of the size of the codebooks, reach the driver.

Vectors that are null or hold a null or non-finite component are left out. Components count as
LIMIT at most, so that all sums fit 64 bits. Parts are equal but for the first ones, which take one
component more each where the length can't be divided; vectors of another length than the first are
cut or filled with zeros. Rows with equal ids are ordered by their vectors, and each has a code.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from claimscope.llm.tasks import map_batches

PARTS, ENTRIES, ROUNDS = 8, 16, 6
SCALE = 4096  # steps of a component between 0 and 1
LIMIT = 1 << 24


def whole_vectors(vectors: DataFrame, column: str = "embedding") -> DataFrame:
    """Vectors with whole-numbered components; the unusable ones are left out."""
    finite = F.forall(column, lambda x: F.coalesce(F.abs(x.cast("double")) < float("inf"), F.lit(False)) & ~F.isnan(x))
    steps = F.transform(column, lambda x: F.greatest(F.lit(-LIMIT), F.least(F.lit(LIMIT), F.floor(x.cast("double") * SCALE))).cast("int"))
    return vectors.where(F.col(column).isNotNull() & (F.size(column) > 0) & finite).withColumn(column, steps)


def _distances(parts: np.ndarray, entry: np.ndarray) -> np.ndarray:
    apart = parts - entry
    return np.einsum("ij,ij->i", apart, apart)


def nearest(parts: np.ndarray, start: np.ndarray, book: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest entry of each part and its squared distance, from any earlier entries; ties go to the lower index."""
    best, error = start.copy(), np.zeros(len(parts), np.int64)
    between = ((book[:, None] - book[None]) ** 2).sum(2)
    by_entry = np.argsort(start, kind="stable")
    ends = np.searchsorted(start[by_entry], np.arange(len(book) + 1))
    for own in range(len(book)):
        ball = by_entry[ends[own]:ends[own + 1]]
        if not len(ball):
            continue
        away = _distances(parts[ball], book[own])
        order = np.argsort(-away, kind="stable")  # the outermost ring first
        ball, away = ball[order], away[order]
        entry, least = np.full(len(ball), own), away.copy()
        # Squared distances: half the way to a neighbour is a quarter of its square.
        neighbours = np.flatnonzero(between[own] <= 4 * away[0])
        for other in neighbours[neighbours != own]:
            ring = np.searchsorted(-4 * away, -between[own, other], "right")  # parts this far out or farther
            apart = _distances(parts[ball[:ring]], book[other])
            closer = (apart < least[:ring]) | (apart == least[:ring]) & (other < entry[:ring])
            entry[:ring][closer], least[:ring][closer] = other, apart[closer]
        best[ball], error[ball] = entry, least
    return best, error


def _cuts(length: int, parts: int) -> np.ndarray:
    return np.cumsum([0, *(length // parts + (i < length % parts) for i in range(parts))])


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    sizes = np.diff(column.offsets.to_numpy())
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
    if (sizes == length).all():
        return flat.reshape(-1, length)
    out, ends = np.zeros((len(sizes), length), np.int64), np.cumsum(sizes)
    for i, (size, end) in enumerate(zip(sizes, ends)):
        out[i, :min(size, length)] = flat[end - size:end][:length]
    return out


def assign(rows: DataFrame, books: list[np.ndarray], column: str = "embedding", sums: bool = False) -> DataFrame:
    """Give every part its nearest entry, starting from those in ``entries``.

    Adds ``entries`` (one index for each part) and ``error`` (squared distances summed over the parts). With
    ``sums``, each Spark partition ends with one more row whose column ``sums`` holds, for each part position
    and entry, the number of its parts and their sum.
    """
    known = rows.sparkSession.sparkContext.broadcast(books)
    length, started = sum(book.shape[1] for book in books), "entries" in rows.columns
    schema = T.StructType([*(f for f in rows.drop("entries", "error", "sums").schema.fields),
                           T.StructField("entries", T.ArrayType(T.IntegerType())), T.StructField("error", T.LongType()),
                           T.StructField("sums", T.ArrayType(T.LongType()))])
    arrow = [f.name for f in schema.fields[:-3]]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        books = known.value
        cuts = np.cumsum([0, *(book.shape[1] for book in books)])
        totals = [np.zeros((len(book), 1 + book.shape[1]), np.int64) for book in books]
        last = None
        for batch in batches:
            if not batch.num_rows:
                continue
            last, n = batch, batch.num_rows
            vectors = _matrix(batch.column(batch.schema.get_field_index(column)), length)
            before = _matrix(batch.column(batch.schema.get_field_index("entries")), len(books)) if started else np.zeros((n, len(books)), np.int64)
            entries, error = np.empty((n, len(books)), np.int32), np.zeros(n, np.int64)
            for k, book in enumerate(books):
                parts = np.ascontiguousarray(vectors[:, cuts[k]:cuts[k + 1]])
                best, away = nearest(parts, before[:, k], book)
                entries[:, k] = best
                error += away
                if sums:
                    for own in range(len(book)):
                        mine = parts[best == own]
                        totals[k][own, 0] += len(mine)
                        totals[k][own, 1:] += mine.sum(0)
            lists = pa.ListArray.from_arrays(np.arange(0, entries.size + 1, len(books), np.int32), entries.ravel())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(batch.schema.get_field_index(name)) for name in arrow), lists, pa.array(error),
                 pa.nulls(n, pa.list_(pa.int64()))], names=[*arrow, "entries", "error", "sums"])
        if sums and last is not None:
            yield pa.RecordBatch.from_arrays(
                [*(pa.nulls(1, last.schema.field(name).type) for name in arrow), pa.nulls(1, pa.list_(pa.int32())),
                 pa.nulls(1, pa.int64()), pa.array([np.concatenate([t.ravel() for t in totals])], pa.list_(pa.int64()))],
                names=[*arrow, "entries", "error", "sums"])

    return map_batches(rows, run, schema)


def encode(vectors: DataFrame, folder: str, key: str = "vec_id", column: str = "embedding", parts: int = PARTS,
           size: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, list[np.ndarray]]:
    """``entries`` and ``error`` of every usable vector, and the codebooks, one for each part position.

    ``folder`` is a new folder for the tables between the passes. The codebooks start as the parts of
    the vectors with the smallest keys; entries that no part uses stay as they are.
    """
    spark, rows = vectors.sparkSession, whole_vectors(vectors.drop("entries", "error", "sums"), column)
    first = [r[0] for r in rows.orderBy(key, column).limit(size).select(column).collect()]
    if not first:
        return rows.drop(column).select("*", F.array().cast("array<int>").alias("entries"), F.lit(0).cast("long").alias("error")), []
    cuts = _cuts(len(first[0]), parts)
    seeds = np.array([(v + [0] * len(first[0]))[:len(first[0])] for v in first], np.int64)
    books = [seeds[:, a:b] for a, b in zip(cuts, cuts[1:])]
    for i in range(rounds):
        assign(rows, books, column, sums=True).write.parquet(f"{folder}/round-{i}")
        stored = spark.read.schema(_stored_schema(rows)).parquet(f"{folder}/round-{i}")
        totals = (stored.where("sums is not null").select(F.posexplode("sums").alias("at", "value"))
                  .groupBy("at").agg(F.sum("value").alias("value")).orderBy("at").collect())
        flat = np.array([r["value"] for r in totals], np.int64)
        for k, book in enumerate(books):
            mine, flat = flat[:len(book) * (1 + book.shape[1])].reshape(len(book), -1), flat[len(book) * (1 + book.shape[1]):]
            used = mine[:, :1] > 0
            books[k] = np.where(used, mine[:, 1:] // np.maximum(mine[:, :1], 1), book)  # // rounds down, below 0 too
        rows = stored.where("sums is null").drop("error", "sums")
    assign(rows, books, column).drop(column, "sums").write.parquet(f"{folder}/codes")
    return spark.read.parquet(f"{folder}/codes"), books


def _stored_schema(rows: DataFrame) -> T.StructType:
    return T.StructType([*rows.drop("entries", "error", "sums").schema.fields, T.StructField("entries", T.ArrayType(T.IntegerType())),
                         T.StructField("error", T.LongType()), T.StructField("sums", T.ArrayType(T.LongType()))])
