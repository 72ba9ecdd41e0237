"""Near-duplicate documents by circulant MinHash and exact verification.

A document is the set of its distinct shingles (runs of consecutive words).
One permutation scatters the shingles, a second one, shifted by one place for
each coordinate, gives all coordinates of the signature.  Documents that agree
in a whole band of coordinates are candidates, and a link stands only if the
full sets are similar enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgewise.llm.components import components, saved, written
from lodgewise.llm.text_arrays import CHUNK_BYTES, U64, Texts, chunks, mixed, text_column, words_of, map_batches

# 47 bands of 6 coordinates miss a pair of exactly 80 % similarity less than once
# in a million; texts that have only a passage in common rarely share a band.
BANDS = 47
BAND_SIZE = 6
# The last byte of so many coordinates is a document's sketch.  At the required
# similarity two sketches agree in far more places than ``SKETCH_SLACK`` below it.
SKETCH = 256
SKETCH_SLACK = 0.18
SIMILAR_PERCENT = 80
# Candidate pairs are only listed one by one while there are this many for each document.
PAIRS_PER_DOCUMENT = 4
HUB_ROUNDS = 2
# Up to so many ids are sent to the texts, so that only the texts they name are shuffled.
BROADCAST_IDS = 1_000_000

_SHIFTS = np.arange(BANDS * BAND_SIZE, dtype=np.uint32)
_BLOCK = 128


def shingle_sets(texts: Texts, size: int) -> list[np.ndarray]:
    """The sorted distinct shingle hashes of each text.

    A text with fewer than ``size`` words has one shingle, all its words; one
    without words has none.
    """
    words = words_of(texts, lower=True)
    n = len(words.hashes)
    rolled = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        rolled[:max(n - i, 0)] = mixed(rolled[:max(n - i, 0)] + words.hashes[i:])
    sets = []
    for first, last in zip(words.ends[:-1], words.ends[1:]):
        if last - first >= size:
            sets.append(np.unique(rolled[first:last - size + 1]))
        elif last > first:
            whole = np.zeros(1, dtype=np.uint64)
            for word in words.hashes[first:last]:
                whole = mixed(whole + word)
            sets.append(whole)
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def signature(shingles: np.ndarray) -> np.ndarray:
    """The circulant MinHash signature of a set of shingle hashes that is not empty."""
    scattered = (shingles >> U64(32)).astype(np.uint32)[:, None]
    least = np.full(len(_SHIFTS), 0xFFFFFFFF, dtype=np.uint32)
    placed, spare = np.empty((2, min(_BLOCK, len(scattered)), len(_SHIFTS)), dtype=np.uint32)
    for i in range(0, len(scattered), _BLOCK):
        part = scattered[i:i + _BLOCK]
        x, y = placed[:len(part)], spare[:len(part)]
        np.add(part, _SHIFTS, out=x)
        # The second permutation: a one-to-one scrambling of 32-bit values.
        for shift, factor in ((16, 0x7FEB352D), (15, 0x846CA68B)):
            np.right_shift(x, shift, out=y)
            np.bitwise_xor(x, y, out=x)
            np.multiply(x, np.uint32(factor), out=x)
        np.minimum(least, x.min(axis=0), out=least)
    return least ^ (least >> np.uint32(16))


def band_keys(coordinates: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band, different between bands."""
    rows = coordinates.reshape(BANDS, BAND_SIZE).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)
    for i in range(BAND_SIZE):
        keys = mixed(keys + rows[:, i])
    return keys.view(np.int64)


def _features(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, n_shingles, set_a, set_b, bands, sketch``: equal sets have equal ``set_a, set_b``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            sets = shingle_sets(texts, size)
            keys = np.array([(mixed(s).sum(), mixed(s ^ U64(0x5555555555555555)).sum()) for s in sets],
                            dtype=np.uint64).view(np.int64)
            signatures = [signature(s) if len(s) else None for s in sets]
            bands = [None if s is None else band_keys(s) for s in signatures]
            sketches = [None if s is None else s[:SKETCH].astype(np.uint8).tobytes() for s in signatures]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array([len(s) for s in sets], pa.int64()),
                 pa.array(keys[:, 0]), pa.array(keys[:, 1]), pa.array(bands, pa.list_(pa.int64())),
                 pa.array(sketches, pa.binary())],
                names=["doc_id", "n_shingles", "set_a", "set_b", "bands", "sketch"])

    return map_batches(docs, run, "doc_id long, n_shingles long, set_a long, set_b long, bands array<long>, sketch binary")


def _promising(pairs: DataFrame, sketches: DataFrame, percent: int) -> DataFrame:
    """Leaves out pairs whose sketches agree too little for the similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            one, other = (text_column(batch.column(i)).data.reshape(-1, SKETCH) for i in (2, 3))
            agree = (one == other).mean(axis=1) >= percent / 100 - SKETCH_SLACK
            yield batch.select(["a", "b"]).filter(pa.array(agree))

    return (
        pairs.join(sketches.select(F.col("doc_id").alias("a"), F.col("sketch").alias("sketch_a")), "a")
        .join(sketches.select(F.col("doc_id").alias("b"), F.col("sketch").alias("sketch_b")), "b")
        .select("a", "b", "sketch_a", "sketch_b").mapInArrow(run, "a long, b long")
    )


def _texts(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id, text`` of at least the documents in ``ids``, a saved table's column."""
    ids = ids.toDF("doc_id").distinct()
    if ids.count() <= BROADCAST_IDS:
        docs = docs.join(F.broadcast(ids), "doc_id", "left_semi")
    return docs.select("doc_id", "text")


def _verified(pairs: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs ``(a, b)`` whose full shingle sets are at least ``percent`` similar."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, left in chunks(batches, "text_a", CHUNK_BYTES // 2):
            right = text_column(batch.column(3))
            alike = []
            for x, y in zip(shingle_sets(left, size), shingle_sets(right, size)):
                both = len(np.intersect1d(x, y, assume_unique=True))
                alike.append(100 * both >= percent * (len(x) + len(y) - both))
            yield batch.select(["a", "b"]).filter(pa.array(alike, pa.bool_()))

    texts = _texts(docs, pairs.select(F.explode(F.array("a", "b"))))
    return (
        pairs.join(texts.select(F.col("doc_id").alias("a"), F.col("text").alias("text_a")), "a")
        .join(texts.select(F.col("doc_id").alias("b"), F.col("text").alias("text_b")), "b")
        .select("a", "b", "text_a", "text_b")
        .mapInArrow(run, "a long, b long")
    )


def _hub_pairs(buckets: DataFrame, turn: int, percent: int) -> DataFrame:
    """Each bucket's documents paired with one of them, chosen anew each turn."""
    rank = F.struct(F.xxhash64("doc", F.lit(turn)) if turn else F.lit(0).cast("long"), "doc", "size", "component")
    hubs = buckets.groupBy("band").agg(F.min(rank).alias("hub"))
    return _possible(
        buckets.join(hubs, "band").where("component <> hub.component")
        .select(F.col("hub.doc").alias("a"), F.col("doc").alias("b"),
                F.col("hub.size").alias("size_a"), F.col("size").alias("size_b")), percent)


def _possible(pairs: DataFrame, percent: int) -> DataFrame:
    """Distinct pairs whose set sizes allow the similarity."""
    fits = F.least("size_a", "size_b") * 100 >= F.greatest("size_a", "size_b") * percent
    return pairs.where(fits).select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct()


def _rare_pairs(members: DataFrame, docs: DataFrame, size: int, percent: int) -> DataFrame:
    """Every pair of different components among ``members(doc, component)`` that may be linked.

    All shingles are put in one order: those of a single component first, then
    those that few members hold.  Two similar sets then share one of the first
    shingles of each, so members that only have common passages in common are
    never paired.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            for doc, component, shingles in zip(batch.column(0), batch.column(2), shingle_sets(texts, size)):
                n = len(shingles)
                yield pa.RecordBatch.from_arrays(
                    [pa.repeat(doc, n), pa.repeat(component, n), pa.repeat(pa.scalar(n, pa.int64()), n),
                     pa.array(shingles.view(np.int64))], names=["doc", "component", "size", "shingle"])

    texts = (_texts(docs, members.select("doc")).dropDuplicates(["doc_id"])
             .join(members.distinct().withColumnRenamed("doc", "doc_id"), "doc_id")
             .select(F.col("doc_id").alias("doc"), "text", "component"))
    shingles = written(texts.mapInArrow(run, "doc long, component long, size long, shingle long"))
    holders = shingles.groupBy("shingle").agg(
        F.count("*").alias("holders"), F.min("component").alias("low"), F.max("component").alias("high")
    ).where("low < high").select("shingle", "holders")
    # From the first shingle they share on, similar sets x and y must have room for all they
    # share: p / (1 + p) of both sizes, so p of the larger set and 2p / (1 + p) of the smaller.
    # Room is the number of shingles from there to the end, so those of one component needn't be ranked.
    room = F.row_number().over(Window.partitionBy("doc").orderBy(F.desc("holders"), F.desc("shingle")))
    first = written(
        shingles.join(holders, "shingle").withColumn("room", room)
        .where(F.col("room") * 100 >= F.col("size") * percent)
        .select("shingle", "doc", "component", "size", "room"))
    larger = first.select("shingle", *(F.col(c).alias(f"{c}_b") for c in ("doc", "component", "size", "room")))
    return _possible(
        first.where(F.col("room") * (100 + percent) >= F.col("size") * (2 * percent)).join(larger, "shingle")
        .where((F.struct("size", "doc") < F.struct("size_b", "doc_b")) & (F.col("component") != F.col("component_b"))
               & (F.least("room", "room_b") * (100 + percent) >= (F.col("size") + F.col("size_b")) * percent))
        .select(F.col("doc").alias("a"), F.col("doc_b").alias("b"), F.col("size").alias("size_a"), "size_b"), percent)


def near_duplicate_groups(docs: DataFrame, shingle_words: int = 5,
                          percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id, kept`` for every document.

    Documents are linked when their shingle sets share at least ``percent`` of
    their union; ``component_id`` is the least ``doc_id`` reachable over links
    and ``kept`` marks the document that bears it.  Texts are compared in
    lower case (ASCII letters).  Null texts and texts without words are linked
    with nothing.  Rows that repeat a ``doc_id`` with equal text each get the
    same answer; a row without ``doc_id`` is compared with nothing, has a null
    component and is kept.  Other columns are ignored.

    Equal sets are folded into one first.  Candidates in a bucket are compared
    with one of them, the hub, and only documents of a bucket that are still
    in different components need more comparisons, so a large group of copies
    costs one comparison for each copy and not one for each pair.  Where many
    stay apart, only those that share a rare shingle are compared further.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    features = written(_features(docs, shingle_words))
    sets = features.where("doc_id is not null and n_shingles > 0")
    classes = sets.groupBy("set_a", "set_b").agg(F.min("doc_id").alias("doc"))
    firsts = sets.join(classes.select(F.col("doc").alias("doc_id")), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    buckets = firsts.select(F.explode("bands").alias("band"), F.col("doc_id").alias("doc"),
                            F.col("n_shingles").alias("size"))
    shared = buckets.groupBy("band").agg(F.count("*").alias("n")).where("n > 1").drop("n")
    buckets = written(buckets.join(shared, "band")).withColumn("component", F.col("doc"))
    found = _linked(buckets, firsts.select("doc_id", "sketch"), docs, shingle_words, percent)
    joined = classes.join(found, F.col("doc") == F.col("node"), "left").select(
        "set_a", "set_b", F.coalesce("component", "doc").alias("component"))
    answer = F.when(F.col("n_shingles") > 0, F.col("component")).otherwise(F.col("doc_id"))
    return (
        features.drop("bands", "sketch").join(joined, ["set_a", "set_b"], "left")
        .select("doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), answer).alias("component_id"))
        .withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
    )


def _linked(buckets: DataFrame, sketches: DataFrame, docs: DataFrame, shingle_words: int,
            percent: int) -> DataFrame:
    """``(node, component)`` of the documents in ``buckets`` that have links."""
    links = None
    for turn in range(HUB_ROUNDS + 1):
        mixed_buckets, listed = buckets, False
        if turn:
            mixed_buckets = written(buckets.join(
                buckets.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"))
                .where("low < high").select("band"), "band"))
            sizes = mixed_buckets.groupBy("band", "component").agg(F.count("*").alias("n"))
            open_pairs, n = sizes.groupBy("band").agg(
                ((F.pow(F.sum("n"), 2) - F.sum(F.pow("n", F.lit(2)))) / 2).alias("pairs"), F.sum("n").alias("n")
            ).agg(F.sum("pairs"), F.sum("n")).first()
            if not n:
                break
            listed = open_pairs <= PAIRS_PER_DOCUMENT * n
        if not listed and turn == HUB_ROUNDS:
            pairs, listed = _rare_pairs(mixed_buckets.select("doc", "component"), docs, shingle_words, percent), True
        elif listed:
            other = mixed_buckets.select("band", *(F.col(c).alias(f"{c}_b") for c in ("doc", "size", "component")))
            pairs = _possible(
                mixed_buckets.join(other, "band").where("doc < doc_b and component <> component_b")
                .select(F.col("doc").alias("a"), F.col("doc_b").alias("b"),
                        F.col("size").alias("size_a"), F.col("size_b")), percent)
        else:
            pairs = _hub_pairs(mixed_buckets, turn, percent)
        new = saved(_verified(saved(_promising(pairs, sketches, percent)), docs, shingle_words, percent))
        links = new if links is None else links.unionByName(new)
        found = components(links)
        if listed:
            break
        buckets = written(mixed_buckets.drop("component").join(
            found.select(F.col("node").alias("doc"), "component"), "doc", "left")
            .select("band", "doc", "size", F.coalesce("component", "doc").alias("component")))
    return found


def keep_one_of_each_group(docs: DataFrame, shingle_words: int = 5,
                           percent: int = SIMILAR_PERCENT) -> DataFrame:
    """The documents without near-duplicates of a smaller ``doc_id``, with all their columns.

    Documents without ``doc_id`` stay.  Of rows with the same ``doc_id`` and
    text one stays, so a table loaded twice gives its documents once.
    """
    rows = near_duplicate_groups(docs, shingle_words, percent).where("doc_id is not null").groupBy("doc_id")
    special = saved(rows.agg(F.every("kept").alias("kept"), F.count("*").alias("n")).where("not kept or n > 1"))
    repeated = docs.join(special.where("kept").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return (docs.join(special.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)
            .unionByName(repeated.select(*docs.columns)))
