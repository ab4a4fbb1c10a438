"""Placement of documents on shards by a weighted tree of regions, racks and shards.

A document walks down the tree. At each level it draws a number for every child from its key
and the child's name, scaled by the child's weight, and follows the smallest. A draw depends on
nothing but the key, the name and that child's weight, so a change of weights moves documents
only into subtrees that grew or out of subtrees that shrank. An added shard opens a region of
its own; it therefore takes documents only into itself and moves nothing among the others.

Everything is a Spark expression: no data leaves the JVM and no text is shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_SLOT_GROUP = 100_000


@dataclass(frozen=True)
class ShardTree:
    """Regions of racks of (shard number, weight)."""

    regions: tuple[tuple[tuple[tuple[int, float], ...], ...], ...]

    @classmethod
    def even(cls, shards: int, racks: int = 2, per_rack: int = 4) -> ShardTree:
        """``shards`` shards of weight 1, filled rack by rack, ``racks`` racks to a region."""
        rack = [tuple((s, 1.0) for s in range(i, min(i + per_rack, shards))) for i in range(0, shards, per_rack)]
        return cls(tuple(tuple(rack[i:i + racks]) for i in range(0, len(rack), racks)))

    def with_shard(self, weight: float = 1.0) -> ShardTree:
        """The tree with one more shard, in a new region."""
        new = 1 + max(s for region in self.regions for rack in region for s, _ in rack)
        return ShardTree((*self.regions, (((new, weight),),)))


def _draw(key: Column, name: str, weight: float) -> Column:
    """An exponential draw with rate ``weight``: the smallest of several wins by its weight's share."""
    uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(name)), 11) + F.lit(0.5)) / F.lit(float(2**53))
    return -F.log(uniform) / F.lit(weight)


def _descend(key: Column, children: list[tuple[str, float, Column]]) -> Column:
    if len(children) == 1:
        return children[0][2]
    draws = [F.struct(_draw(key, name, weight).alias("draw"), F.lit(i).alias("child"))
             for i, (name, weight, _) in enumerate(children)]
    chosen = F.least(*draws)["child"]
    found = F.when(chosen == 0, children[0][2])
    for i, (_, _, below) in enumerate(children[1:], 1):
        found = found.when(chosen == i, below)
    return found


def shard_of(key: Column, tree: ShardTree) -> Column:
    """The shard of a document key; a null key is a key like any other."""
    regions = []
    for r, region in enumerate(tree.regions):
        racks = []
        for k, rack in enumerate(region):
            shards = [(f"shard {s}", w, F.lit(s)) for s, w in rack]
            racks.append((f"rack {r}.{k}", sum(w for _, w in rack), _descend(key, shards)))
        regions.append((f"region {r}", sum(w for _, w, _ in racks), _descend(key, racks)))
    return _descend(key, regions)


def place(docs: DataFrame, tree: ShardTree, key: str = "doc_id") -> DataFrame:
    """Add ``shard`` and ``grown_shard``, the shard once the tree has one more; existing columns of
    these names are replaced. Repeated keys land on one shard."""
    return docs.withColumns({"shard": shard_of(F.col(key), tree),
                             "grown_shard": shard_of(F.col(key), tree.with_shard())})


def number_slots(placed: DataFrame, order: list[str], group_rows: int = ROWS_PER_SLOT_GROUP) -> DataFrame:
    """Add ``slot``: rows of each shard numbered from 0 without gaps.

    Rows are dealt into groups of about ``group_rows`` by a hash of the ``order`` columns, numbered
    inside their group, and shifted by the sizes of the shard's earlier groups. So no task holds a
    whole shard. Rows equal in all ``order`` columns get different slots in any order.
    """
    groups = max(1, placed.count() // (group_rows * 8))
    dealt = placed.withColumn("slot_group", F.pmod(F.xxhash64(*order), F.lit(groups)))
    sizes = dealt.groupBy("shard", "slot_group").count()
    before = Window.partitionBy("shard").orderBy("slot_group").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("shard", "slot_group", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("slots_before"))
    inside = Window.partitionBy("shard", "slot_group").orderBy(*order)
    return (dealt.withColumn("slot", F.row_number().over(inside) - 1)
            .join(offsets, ["shard", "slot_group"])
            .withColumn("slot", (F.col("slot") + F.col("slots_before")).cast("long"))
            .drop("slot_group", "slots_before"))


def write_shards(placed: DataFrame, path: str) -> None:
    """Write placed rows to one folder per shard under ``path``, which must not exist yet."""
    placed.write.partitionBy("shard").parquet(path)
