"""Conversations as one tree of shared beginnings.

Every node is a sequence of turns with which some conversations start: its members. A tree of them
shows which openings are shared, how often, and how much text a store saves that keeps each shared
turn once.

Turns become digests, and a conversation the digests of its turns in a row, so Spark can sort
conversations by their turns and deal them in ranges. Each task reads its range in blocks. Inside a
block, turns are numbered in order, and a ternary search tree is built by inserting the median
conversation first, so its branches are balanced. One walk back over the nodes adds up members,
leaves and savings. Only a node that neighbouring blocks share needs more: every block counts no
child, leaf or text that an earlier one has counted, so the shares of such a node just add up.

Conversations are ordered by ``turn``, null first, then role and text; a null role or text counts as
empty. Repeated rows are turns of their own. Rows without ``conv_id`` belong to no conversation. An
empty table has no tree. A conversation's digests, not its texts, must fit a task's memory.
"""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimscope.llm.tasks import map_batches
from claimscope.sources.workspace import ensure_checkpoint_dir

DIGEST = 16  # bytes of a turn's digest
BLOCK_TURNS = 100_000  # turns that one search tree takes, or a single longer conversation

SHARES = """node binary, parent binary, parent_conv_id long, conv_id long, depth long, n_convs long, n_children long,
    n_leaves long, saved_chars long, first_end long, ends string"""


def encode_turns(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each conversation: ``key``, the digests of its turns, and ``sizes``, their code points.

    ``conv_ids`` adds conversations that may have no turns.
    """
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    digest = F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256)
    items = turns.select("conv_id", F.struct("turn", role.alias("role"), digest.substr(1, 2 * DIGEST).alias("digest"),
                                             F.length(text).alias("size")).alias("item"))
    if conv_ids is not None:
        items = items.unionByName(conv_ids.select("conv_id").withColumn("item", F.lit(None).cast(items.schema["item"].dataType)))
    return (items.where("conv_id is not null").groupBy("conv_id").agg(F.array_sort(F.collect_list("item")).alias("items"))
            .select("conv_id", F.unhex(F.array_join("items.digest", "")).alias("key"), F.col("items.size").alias("sizes")))


def _shared(a: bytes, b: bytes) -> int:
    """Number of turns with which both keys start."""
    low, high = 0, min(len(a), len(b)) // DIGEST
    while low < high:
        middle = (low + high + 1) // 2
        low, high = (middle, high) if a[:middle * DIGEST] == b[:middle * DIGEST] else (low, middle - 1)
    return low


class SearchTree:
    """A ternary search tree of turn sequences; ``items`` are the turns' numbers.

    Node 0 is the root. ``low`` and ``high`` link the turns that may follow the same sequence,
    ``middle`` leads to the turns after this one. A node's parent always has a smaller number.
    """

    def __init__(self):
        self.item, self.low, self.high, self.middle, self.parent, self.depth, self.size = [-1], [0], [0], [0], [-1], [0], [0]

    def insert(self, items: list[int], sizes: list[int]) -> list[int]:
        """Add a sequence; returns its nodes from the root on."""
        path = [0]
        for item, size in zip(items, sizes):
            at, links, node = path[-1], self.middle, self.middle[path[-1]]
            while node and self.item[node] != item:
                at, links = node, self.low if item < self.item[node] else self.high
                node = links[at]
            if not node:
                node = links[at] = len(self.item)
                for values, value in ((self.item, item), (self.low, 0), (self.high, 0), (self.middle, 0),
                                      (self.parent, path[-1]), (self.depth, len(path)), (self.size, size)):
                    values.append(value)
            path.append(node)
        return path


def _medians_first(n: int) -> Iterator[int]:
    ranges = [(0, n)]
    while ranges:
        a, b = ranges.pop()
        if a < b:
            yield (a + b) // 2
            ranges += [((a + b) // 2 + 1, b), (a, (a + b) // 2)]


def block_nodes(convs: list[tuple[bytes, int, list[int]]], before: int | None, after: int | None) -> Iterator[tuple]:
    """Nodes of a block of sorted conversations (key, id, sizes), as rows of SHARES.

    ``before`` and ``after`` are the numbers of turns shared with the last conversation before the block
    and the first one after it; None where there is none. A node shared with either has a ``node`` id
    and the text of its ends; the others are complete, and ``ends`` is their digest.
    """
    digests = sorted({key[a:a + DIGEST] for key, _, _ in convs for a in range(0, len(key), DIGEST)})
    runs: list[list] = []  # equal conversations: key, sizes, ids
    for key, conv, sizes in convs:
        if not runs or runs[-1][0] != key:
            runs.append([key, sizes, []])
        runs[-1][2].append(conv)
    tree, ends, first_path, last_path = SearchTree(), {}, [0], [0]
    for i in _medians_first(len(runs)):
        key, sizes, ids = runs[i]
        path = tree.insert([bisect_left(digests, key[a:a + DIGEST]) for a in range(0, len(key), DIGEST)], sizes)
        ends[path[-1]] = ids
        first_path, last_path = path if i == 0 else first_path, path if i == len(runs) - 1 else last_path
    old = set(first_path[:before + 1]) if before is not None else set()
    ongoing = set(last_path[:after + 1]) if after is not None else set()
    n = len(tree.item)
    members, children, leaves, saved = [len(ends.get(i, ())) for i in range(n)], [0] * n, [0] * n, [0] * n
    smallest = [ends[i][0] if i in ends else None for i in range(n)]
    has_child = [False] * n
    for i in range(n - 1, -1, -1):  # children before their parents
        leaves[i] += not has_child[i] and i not in ongoing
        saved[i] += (members[i] - (i not in old)) * tree.size[i]
        up = tree.parent[i]
        if up >= 0:
            has_child[up] = True
            members[up] += members[i]
            children[up] += i not in old
            leaves[up] += leaves[i]
            saved[up] += saved[i]
            smallest[up] = smallest[i] if smallest[up] is None else min(smallest[up], smallest[i])
    shared = {}
    for path, key in ((first_path, runs[0][0]), (last_path, runs[-1][0])):
        digest = hashlib.sha256()
        for depth, node in enumerate(path):
            if node not in old and node not in ongoing:
                break
            digest.update(key[(depth - 1) * DIGEST:depth * DIGEST] if depth else b"")
            shared[node] = digest.digest()
    for i in range(n):
        up, ids = tree.parent[i], ends.get(i)
        text = ",".join(map(str, ids)) if ids else None
        if i not in shared:
            text = hashlib.sha256((text or "").encode()).hexdigest()
        yield (shared.get(i), shared.get(up), None if up < 0 or up in shared else smallest[up], smallest[i], tree.depth[i],
               members[i], children[i], leaves[i], saved[i], ids[0] if ids else None, text)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[bytes, int, list[int]]]:
    for batch in batches:
        for a in range(0, batch.num_rows, 1000):
            part = batch.slice(a, 1000)
            yield from zip(*(part.column(part.schema.get_field_index(name)).to_pylist() for name in ("key", "conv_id", "sizes")))


def _as_batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)], schema=schema)


_LONGS = ("parent_conv_id", "conv_id", "depth", "n_convs", "n_children", "n_leaves", "saved_chars", "first_end")
_SHARES = pa.schema([("node", pa.binary()), ("parent", pa.binary()), *((name, pa.int64()) for name in _LONGS), ("ends", pa.string())])
_EDGES = pa.schema([("range", pa.int32()), ("first", pa.binary()), ("last", pa.binary())])


def _edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """First and last key of a Spark partition."""
    first = last = None
    for batch in batches:
        if batch.num_rows:
            keys = batch.column(0)
            first, last = keys[0].as_py() if first is None else first, keys[-1].as_py()
    if first is not None:
        yield _as_batch([(TaskContext.get().partitionId(), first, last)], _EDGES)


def _merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add up the shares of each node; they come sorted by node and by their first end."""
    total, digest, found = None, None, []

    def done() -> tuple:
        return (*total[:-1], digest.hexdigest())

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if total is None or total[0] != row[0]:
                if total is not None:
                    found.append(done())
                total, digest, text_before = list(row), hashlib.sha256(), False
            else:
                total[3] = min(total[3], row[3])
                for i in range(5, 9):
                    total[i] += row[i]
            if row[-1]:
                digest.update((("," if text_before else "") + row[-1]).encode())
                text_before = True
        if len(found) > 10_000:
            yield _as_batch(found, _SHARES)
            found = []
    if total is not None:
        found.append(done())
        yield _as_batch(found, _SHARES)


def build(turns: DataFrame, folder: str, conv_ids: DataFrame | None = None, block_turns: int = BLOCK_TURNS) -> DataFrame:
    """One row for each node of the tree; ``folder`` is a new folder for its table.

    Columns: ``conv_id``, its smallest member; ``depth``, its number of turns; ``parent_conv_id``;
    ``n_convs``, its members; ``n_children``; ``n_leaves`` of the subtree; ``saved_chars``, the text that the
    subtree's members share; and ``ends``, the SHA-256 of the ids that end there, ascending and joined by commas.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    convs = encode_turns(turns, conv_ids).repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    convs = convs.select("key", "conv_id", "sizes").checkpoint()  # fixes the ranges and their order
    edges = map_batches(convs.select("key"), _edges, "range int, first binary, last binary").toPandas().sort_values("range")
    ranges, firsts, lasts = edges["range"].tolist(), edges["first"].tolist(), edges["last"].tolist()
    between = [None, *(_shared(a, b) for a, b in zip(lasts, firsts[1:])), None]
    around = {r: (between[i], between[i + 1]) for i, r in enumerate(ranges)}

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before, end = around.get(TaskContext.get().partitionId(), (None, None))
        block, size = [], 0
        for row in _rows(batches):
            if block and size + len(row[2]) > block_turns:
                after = _shared(block[-1][0], row[0])
                yield from _in_batches(block_nodes(block, before, after))
                before, block, size = after, [], 0
            block.append(row)
            size += len(row[2]) + 1
        if block:
            yield from _in_batches(block_nodes(block, before, end))

    map_batches(convs, grow, SHARES).write.parquet(folder)
    shares = turns.sparkSession.read.parquet(folder)
    split = shares.where("node is not null").repartition("node").sortWithinPartitions("node", "first_end")
    merged = map_batches(split, _merge, SHARES)
    known = shares.where("node is null and parent is null")
    below = shares.where("node is null and parent is not null").unionByName(merged)
    parents = merged.select(F.col("node").alias("parent"), F.col("conv_id").alias("above"))
    below = below.join(parents, "parent", "left").withColumn("parent_conv_id", F.col("above"))
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_chars", "ends")
    return known.select(*columns).unionByName(below.select(*columns))


def _in_batches(rows: Iterator[tuple], size: int = 10_000) -> Iterator[pa.RecordBatch]:
    some: list[tuple] = []
    for row in rows:
        some.append(row)
        if len(some) == size:
            yield _as_batch(some, _SHARES)
            some = []
    if some:
        yield _as_batch(some, _SHARES)
