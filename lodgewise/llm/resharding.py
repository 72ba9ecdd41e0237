"""Moves documents between the shards of a stored corpus until each has its new size.

The shards as they are supply bytes and the shards to be take them up to their
capacity.  A minimum-cost flow between the two says how many bytes each shard
hands to each other one, so that the fewest bytes move.  The documents of a
shard are dealt into blocks by hash, whole blocks are chosen to make up the
flow, and only files of shards that give blocks away are written anew.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lodgewise.llm.components import saved

# Blocks of a shard.  The driver handles one number for each block of each shard.
BLOCKS = 1024


def document_size() -> Column:
    """Bytes that a document takes: its text in UTF-8 (none for null) and a separator."""
    return (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long")


def _block() -> Column:
    return F.pmod(F.xxhash64("doc_id", F.crc32(F.col("text").cast("binary"))), F.lit(BLOCKS)).cast("int")


def cheapest_flow(supply: dict[int, int], capacity: dict[int, int],
                  cost: Callable[[int, int], int] = lambda old, new: int(old != new)) -> dict[tuple[int, int], int]:
    """``{(old, new): amount}`` that takes all of ``supply`` to places with enough ``capacity`` at the least cost.

    Amounts go along the cheapest path with room left, one path after another; a path may
    take back what an earlier one sent, so the last flow is the cheapest of all.
    """
    if sum(supply.values()) > sum(capacity.values()):
        raise ValueError("the new shards can't hold all documents")
    flow: dict[tuple[int, int], int] = defaultdict(int)
    left, room = dict(supply), dict(capacity)
    while any(left.values()):
        # Bellman and Ford's shortest paths from every shard that still has something to give.
        far = {("old", i): 0 for i, amount in left.items() if amount}
        came: dict[tuple[str, int], tuple[str, int]] = {}
        changed = True
        while changed:
            changed = False
            for i in supply:
                for j in capacity:
                    old, new, price = ("old", i), ("new", j), cost(i, j)
                    if old in far and far[old] + price < far.get(new, float("inf")):
                        far[new], came[new], changed = far[old] + price, old, True
                    if flow[i, j] and new in far and far[new] - price < far.get(old, float("inf")):
                        far[old], came[old], changed = far[new] - price, new, True
        end = min((("new", j) for j, amount in room.items() if amount), key=far.__getitem__)
        path = [end]
        while path[-1] in came:
            path.append(came[path[-1]])
        steps = list(zip(path[1:], path))
        back = [flow[after[1], before[1]] for before, after in steps if before[0] == "new"]
        amount = min(left[path[-1][1]], room[end[1]], *back)
        for before, after in steps:
            if before[0] == "old":
                flow[before[1], after[1]] += amount
            else:
                flow[after[1], before[1]] -= amount
        left[path[-1][1]] -= amount
        room[end[1]] -= amount
    return {way: amount for way, amount in flow.items() if amount}


def _chosen_blocks(blocks: dict[tuple[int, int], int], flow: dict[tuple[int, int], int],
                   capacity: dict[int, int]) -> dict[tuple[int, int], int]:
    """``{(old shard, block): new shard}``: whole blocks that make up the flow as nearly as they can."""
    wanted = defaultdict(dict)
    for (old, new), amount in flow.items():
        wanted[old][new] = amount
    goal = {}
    filled = dict.fromkeys(capacity, 0)
    for (old, block), size in sorted(blocks.items(), key=lambda item: (-item[1], item[0])):
        quota = wanted[old]
        new = max(quota, key=lambda j: (quota[j], j == old, -j))
        quota[new] -= size
        filled[new] += size
        goal[old, block] = new
    # What whole blocks leave over or short is evened out by single blocks of the right size.
    members = defaultdict(set)
    for place, new in goal.items():
        members[new].add(place)
    while True:
        most, least = (pick(filled, key=lambda j: filled[j] - capacity[j]) for pick in (max, min))
        gap = (filled[most] - capacity[most]) - (filled[least] - capacity[least])
        fitting = [p for p in members[most] if 0 < blocks[p] < gap]
        if not fitting:
            return goal
        place = min(fitting, key=lambda p: (abs(2 * blocks[p] - gap), p))
        members[most].remove(place)
        members[least].add(place)
        filled[most] -= blocks[place]
        filled[least] += blocks[place]
        goal[place] = least


@dataclass(frozen=True)
class ShardedCorpus:
    """Documents stored by shard: ``root/version=V/shard=S`` for each (V, S) in ``parts``."""

    spark: SparkSession
    root: str
    schema: T.StructType
    parts: frozenset[tuple[int, int]]

    def read(self, parts: frozenset[tuple[int, int]] | None = None) -> DataFrame:
        """The documents, with the number of their shard in ``shard``."""
        whole = T.StructType([*self.schema, T.StructField("shard", T.IntegerType())])
        paths = [f"{self.root}/version={v}/shard={s}" for v, s in sorted(self.parts if parts is None else parts)]
        if not paths:
            return self.spark.createDataFrame([], whole)
        return self.spark.read.schema(whole).option("basePath", self.root).parquet(*paths).select(*whole.names)


def store_in_shards(docs: DataFrame, shard: Column, root: str) -> ShardedCorpus:
    """Writes ``docs`` under the new folder ``root``, each to the shard whose number ``shard`` gives.

    A column named ``shard`` is replaced.
    """
    placed = docs.withColumn("shard", shard.cast("int"))
    placed.write.partitionBy("shard").parquet(f"{root}/version=0")
    # One row for each shard.
    used = [row.shard for row in placed.select("shard").distinct().collect()]
    return ShardedCorpus(docs.sparkSession, root, docs.drop("shard").schema, frozenset((0, s) for s in used))


def reshard(corpus: ShardedCorpus, capacity: dict[int, int] | int) -> ShardedCorpus:
    """The corpus in new shards, with as few bytes moved as its documents allow.

    ``capacity`` gives each new shard's share of the bytes, or the number of equal shards,
    from 0 on.  A shard that only receives documents keeps its files and gets
    further ones; one that gives some away is written anew.  The old files
    stay, so ``corpus`` can still be read.  The shares are met to within a small block,
    or the smallest documents where there are fewer documents than blocks.  Null texts,
    repeated rows and rows without ``doc_id`` are moved like all others; copies
    of one row stay together.
    """
    if isinstance(capacity, int):
        capacity = dict.fromkeys(range(capacity), 1)
    if not corpus.parts:
        return corpus
    docs = corpus.read().select("shard", _block().alias("block"), document_size().alias("size"))
    blocks = {(r.shard, r.block): r.size for r in
              docs.groupBy("shard", "block").agg(F.sum("size").alias("size")).collect()}
    supply = defaultdict(int)
    for (old, _), size in blocks.items():
        supply[old] += size
    total, shares, room, passed = sum(supply.values()), sum(capacity.values()), {}, 0
    for new, share in sorted(capacity.items()):
        room[new] = total * (passed + share) // shares - total * passed // shares
        passed += share
    goal = _chosen_blocks(blocks, cheapest_flow(supply, room), room)
    givers = {old for (old, _), new in goal.items() if new != old}
    if not givers:
        return corpus
    version = 1 + max(v for v, _ in corpus.parts)
    places = corpus.spark.createDataFrame(
        [(old, block, new) for (old, block), new in goal.items() if old in givers], "shard int, block int, new int")
    affected = frozenset(part for part in corpus.parts if part[1] in givers)
    # Packed, so that no column of the documents clashes with the ones used here.
    packed = corpus.read(affected).select(F.struct(*corpus.schema.names).alias("doc"), "shard", _block().alias("block"))
    moved = packed.join(F.broadcast(places), ["shard", "block"])
    moved.select("doc.*", F.col("new").alias("shard")).write.partitionBy("shard").parquet(
        f"{corpus.root}/version={version}")
    written = {new for (old, _), new in goal.items() if old in givers}
    return ShardedCorpus(corpus.spark, corpus.root, corpus.schema,
                         (corpus.parts - affected) | {(version, s) for s in written})


def with_slots(docs: DataFrame) -> DataFrame:
    """``docs`` with ``slot``: the places of a shard's documents, from 0 on without gaps.

    Documents are numbered within blocks by ``doc_id``, and blocks follow each other.
    Equal rows may have either place.
    """
    docs = docs.drop("slot")
    packed = saved(docs.select(F.struct(*docs.columns).alias("doc"), "shard", F.col("doc_id").alias("id"),
                               F.pmod(F.xxhash64("doc_id"), F.lit(BLOCKS)).alias("block")))
    before = Window.partitionBy("shard").orderBy("block")
    # At most BLOCKS rows for each shard.
    first = packed.groupBy("shard", "block").count().select(
        "shard", "block", (F.sum("count").over(before) - F.col("count")).alias("first"))
    within = Window.partitionBy("shard", "block").orderBy("id", "doc")
    return packed.join(F.broadcast(first), ["shard", "block"]).select(
        "doc.*", (F.col("first") + F.row_number().over(within) - 1).cast("long").alias("slot"))
