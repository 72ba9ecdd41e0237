"""The tree of conversations that begin alike, found by peeling turns off their ends.

Logged conversations often share their first turns: one system prompt, one
question asked again, one dialogue saved after every answer.  Each distinct run
of first turns is a node.  The deepest nodes are found first.  Then the last
turn of every node is stripped, and what is left is grouped with the
conversations that end there, until only the root, the run of no turns, remains.
A node's figures are summed up as it is found.

Turns are represented by 128-bit digests, so texts are read once and never
shuffled.  A conversation's digests must fit in the memory of a task (16 bytes
for each turn).
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgewise.llm.components import saved
from lodgewise.sources.store import new_scratch

# Depths that at most so many different conversations reach are peeled together,
# a branch to a task; every depth above them is one grouping over the cluster.
FEW = 2_000
IDS_IN_PIECE = 10_000
ROOT = b""

_SEQUENCES = "conv_id long, path array<binary>, sizes array<long>"
_NODE = ("key binary, parent binary, depth long, path array<binary>, sizes array<long>, conv_id long, "
         "n_convs long, n_children long, n_leaves long, saved_tokens long")
_NODE_FIELDS = [field.split()[0] for field in _NODE.split(", ")]


def _sequences(turns: DataFrame) -> DataFrame:
    """``conv_id, path, sizes``: a digest of each run of first turns, and the bytes of each turn's text."""
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.substring(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256), 1, 32))
    ordered = F.array_sort(F.collect_list(F.struct(
        F.col("turn").isNotNull().alias("known"), F.col("turn").cast("double").alias("turn"), role.alias("role"),
        digest.alias("digest"), F.octet_length(text).cast("long").alias("size"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            paths = []
            for digests in batch.column(1).to_pylist():
                path, last = [], ROOT
                for one in digests:
                    last = hashlib.blake2b(last + one, digest_size=16).digest()
                    path.append(last)
                paths.append(path)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(paths, pa.list_(pa.binary())), batch.column(2)],
                names=["conv_id", "path", "sizes"])

    grouped = turns.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        ordered.alias("turns"))
    return grouped.select("conv_id", F.col("turns.digest"), F.col("turns.size")).mapInArrow(run, _SEQUENCES)


def _last(path: str) -> Column:
    return F.coalesce(F.try_element_at(path, F.lit(-1)), F.lit(ROOT))


def _id_digests(members: DataFrame) -> DataFrame:
    """``key, ends_sha256`` over the ascending ids of all members with a key.

    The ids of a popular key are joined in pieces all over the cluster; one task then
    reads the pieces in order and keeps nothing but the state of the digest.
    """
    pieces = members.groupBy("key", F.floor(F.col("conv_id") / IDS_IN_PIECE).alias("piece")).agg(
        F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",").alias("ids"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, state = None, None
        for batch in batches:
            done = []
            for now, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if state is not None and now == key:
                    state.update(b"," + ids.encode())
                    continue
                if state is not None:
                    done.append((key, state.hexdigest()))
                key, state = now, hashlib.sha256(ids.encode())
            yield _digest_rows(done)
        if state is not None:
            yield _digest_rows([(key, state.hexdigest())])

    return (pieces.repartition("key").sortWithinPartitions("key", "piece").select("key", "ids")
            .mapInArrow(run, "key binary, ends_sha256 string"))


def _digest_rows(rows: list[tuple[bytes, str]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array([k for k, _ in rows], pa.binary()), pa.array([d for _, d in rows], pa.string())],
        names=["key", "ends_sha256"])


def _peel_branch(top: int):
    """Peels all conversations of one branch down to the depth below ``top``."""

    def run(branch: pa.Table) -> pa.Table:
        ended = defaultdict(list)
        for row in branch.to_pylist():
            ended[len(row["path"])].append(row)
        nodes, below = [], []
        for depth in range(max(ended), top, -1):
            level = {}
            for row in ended[depth] + below:
                node = level.setdefault(row["path"][depth - 1], {
                    "path": row["path"], "sizes": row["sizes"], "conv_id": row["conv_id"],
                    "n_convs": 0, "n_children": 0, "n_leaves": 0, "saved_tokens": 0})
                node["conv_id"] = min(node["conv_id"], row["conv_id"])
                node["n_convs"] += row["n_convs"]
                node["n_children"] += "key" in row
                node["n_leaves"] += row.get("n_leaves", 0)
                node["saved_tokens"] += row.get("saved_tokens", 0)
            for key, node in level.items():
                node["key"], node["depth"] = key, depth
                node["parent"] = node["path"][depth - 2] if depth > 1 else ROOT
                node["n_leaves"] = node["n_leaves"] or 1
                node["saved_tokens"] += (node["n_convs"] - 1) * node["sizes"][depth - 1]
            below = list(level.values())
            nodes += below
        # Only nodes that are stripped again, outside, still need their path.
        columns = {name: [node[name] for node in nodes] for name in _NODE_FIELDS if name not in ("path", "sizes")}
        for name in ("path", "sizes"):
            columns[name] = [node[name][:depth] if (depth := node["depth"]) == top + 1 else None for node in nodes]
        return pa.table({name: pa.array(columns[name], _ARROW[name]) for name in _NODE_FIELDS})

    return run


_ARROW = {name: pa.int64() for name in _NODE_FIELDS} | {
    "key": pa.binary(), "parent": pa.binary(), "path": pa.list_(pa.binary()), "sizes": pa.list_(pa.int64())}


def _peel_level(ended: DataFrame, below: DataFrame, depth: int) -> DataFrame:
    """The nodes at ``depth``: conversations that end there, and deeper nodes without their last turn."""
    nothing = F.lit(0).cast("long")
    rows = ended.select(
        "path", "sizes", "conv_id", "n_convs", *(nothing.alias(c) for c in ("child", "n_leaves", "saved_tokens"))
    ).unionByName(below.select(
        F.slice("path", 1, depth).alias("path"), F.slice("sizes", 1, depth).alias("sizes"), "conv_id", "n_convs",
        F.lit(1).cast("long").alias("child"), "n_leaves", "saved_tokens"))
    grouped = rows.groupBy(_last("path").alias("key")).agg(
        F.first("path").alias("path"), F.first("sizes").alias("sizes"), F.min("conv_id").alias("conv_id"),
        F.sum("n_convs").alias("n_convs"), F.sum("child").alias("n_children"),
        F.sum("n_leaves").alias("n_leaves"), F.sum("saved_tokens").alias("saved_tokens"))
    size = F.coalesce(F.try_element_at("sizes", F.lit(-1)), nothing)
    parent = F.coalesce(F.try_element_at("path", F.lit(-2)), F.lit(ROOT)) if depth else F.lit(None).cast("binary")
    return grouped.withColumns({
        "parent": parent, "depth": F.lit(depth).cast("long"), "n_leaves": F.greatest("n_leaves", F.lit(1)),
        "saved_tokens": F.col("saved_tokens") + (F.col("n_convs") - 1) * size}).select(*_NODE_FIELDS)


def conversation_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for each distinct run of first turns that some conversation begins with.

    ``turns`` has ``conv_id, turn, role, text``; other columns are ignored.  Turns
    are taken by ``turn``, nulls first, those with equal ``turn`` by role and then in
    an order that depends on their text only; repeated rows are turns of their own.
    A null role or text counts as empty.  Rows without ``conv_id`` are ignored.
    ``conversations`` may name further ``conv_id`` that have no turns.

    Returns ``conv_id`` (the least one that begins with the run), ``depth`` (turns in the
    run), ``parent_conv_id`` (that of the run without its last turn; null for the root),
    ``n_convs``, ``n_children``, ``n_leaves`` (nodes without children in the subtree),
    ``saved_tokens`` (bytes of text that need not be processed again when each node of the
    subtree is processed once) and ``ends_sha256``, a digest of the ids that end there.
    Without conversations there are no rows.
    """
    spark = turns.sparkSession
    each = _sequences(turns)
    if conversations is not None:
        known = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).where("conv_id is not null")
        each = known.distinct().join(each, "conv_id", "full").select(
            "conv_id", *(F.coalesce(c, F.array().cast(kind)).alias(c)
                         for c, kind in (("path", "array<binary>"), ("sizes", "array<long>"))))
    each = saved(each.withColumn("key", _last("path")))
    digests = _id_digests(each.select("key", "conv_id"))
    different = new_scratch(spark, "conversations")
    (each.groupBy("key").agg(
        F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"),
        F.first("path").alias("path"), F.first("sizes").alias("sizes"))
     .withColumn("n_turns", F.size("path")).sortWithinPartitions("n_turns").write.parquet(different))
    sequences = spark.read.parquet(different)
    # One row for each length that occurs.
    lengths = sequences.groupBy("n_turns").count().orderBy(F.desc("n_turns")).collect()
    reach, top = 0, 0
    for length, count in lengths:
        reach += count
        if reach > FEW:
            top = length
            break

    found = new_scratch(spark, "conversation-nodes")
    branch = F.when(F.lit(top > 0), F.try_element_at("path", F.lit(top or 1))).otherwise(F.lit(ROOT))
    deep = sequences.where(F.col("n_turns") > top).select("path", "sizes", "conv_id", "n_convs", branch.alias("branch"))
    level = f"{found}/level={top + 1}"
    deep.groupBy("branch").applyInArrow(_peel_branch(top), _NODE).write.parquet(level)
    for depth in range(top, -1, -1):
        below = spark.read.schema(_NODE).parquet(level).where(F.col("depth") == depth + 1)
        level = f"{found}/level={depth}"
        _peel_level(sequences.where(F.col("n_turns") == depth), below, depth).write.parquet(level)

    nodes = spark.read.schema(_NODE).parquet(f"{found}/level=*")
    parents = nodes.select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    return (
        nodes.join(digests, "key", "left").join(parents, "parent", "left")
        .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
    )
