"""Context-triggered piecewise fingerprints, and their likeness.

A rolling hash of the last few bytes decides where a text is cut, so an edit
moves only the cuts near it.  Each piece adds one character to the signature.
The number of bytes between cuts is a block size that fits the text's length;
a second signature at twice that size lets texts of different lengths be
compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewise.llm.text_arrays import U64, chunks, prefix_hashes, span_hashes, map_batches

ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
ROLLING_BYTES = 7
LEAST_BLOCK = 3
SIGNATURE_PIECES = 64
# Signatures that share no run of so many pieces have a likeness of 0.
COMMON_PIECES = 4

_LETTERS = np.frombuffer(ALPHABET.encode(), np.uint8)


def fingerprint(text: bytes) -> str:
    """``block:signature:signature at twice the block``."""
    block = LEAST_BLOCK
    while block * SIGNATURE_PIECES < len(text):
        block *= 2
    data = np.frombuffer(text, np.uint8)
    sums = prefix_hashes(data)
    stops = np.arange(1, len(data) + 1)
    rolling = span_hashes(sums, np.maximum(stops - ROLLING_BYTES, 0), stops)
    while True:
        cuts = np.flatnonzero(rolling % U64(block) == 0) + 1
        if block == LEAST_BLOCK or len(cuts) >= SIGNATURE_PIECES // 2:
            break
        block //= 2
    wide = np.flatnonzero(rolling % U64(2 * block) == 0) + 1
    return f"{block}:{_signature(sums, cuts)}:{_signature(sums, wide)}"


def _signature(sums: np.ndarray, cuts: np.ndarray) -> str:
    """A character for each piece; pieces beyond the signature's length share its last one."""
    n = len(sums) - 1
    if not n:
        return ""
    cuts = cuts[cuts < n][:SIGNATURE_PIECES - 1]
    starts, stops = np.concatenate([[0], cuts]), np.concatenate([cuts, [n]])
    return _LETTERS[span_hashes(sums, starts, stops) % U64(len(_LETTERS))].tobytes().decode()


def likeness(one: str, other: str) -> float:
    """Between 0 and 1, from the edit distance of two fingerprints at a block size both have.

    Equal fingerprints have a likeness of 1; where no block size is shared it is 0.
    """
    if one == other:
        return 1.0
    size_a, short_a, long_a = one.split(":")
    size_b, short_b, long_b = other.split(":")
    a, b = int(size_a), int(size_b)
    if a == b:
        return max(_alike(short_a, short_b), _alike(long_a, long_b))
    if a == 2 * b:
        return _alike(short_a, long_b)
    if b == 2 * a:
        return _alike(long_a, short_b)
    return 0.0


def _alike(a: str, b: str) -> float:
    """One minus the share of characters to delete or insert to turn ``a`` into ``b``."""
    if not _runs(a) & _runs(b):
        return 0.0
    # The longest common subsequence, one bit for each character of ``a``.
    places: dict[str, int] = {}
    for i, c in enumerate(a):
        places[c] = places.get(c, 0) | 1 << i
    full = (1 << len(a)) - 1
    open_places = full
    for c in b:
        here = open_places & places.get(c, 0)
        open_places = ((open_places + here) | (open_places - here)) & full
    common = len(a) - open_places.bit_count()
    return 2 * common / (len(a) + len(b))


def _runs(signature: str) -> set[str]:
    return {signature[i:i + COMMON_PIECES] for i in range(len(signature) - COMMON_PIECES + 1)}


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` for every row; a null text counts as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = [fingerprint((text.as_py() or "").encode()) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(marks, pa.string())],
                                             names=["doc_id", "fingerprint"])

    return map_batches(docs.select("doc_id", "text"), run, "doc_id long, fingerprint string")


EDITS_SCHEMA = ("doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                "edited_fingerprint string, near_edited double, near_next double")
RANGE_DOCS = 4_000
MOST_RANGES = 10_000


def half_replaced(text: str, following: str) -> str:
    """The text with its second half replaced by the first characters of another."""
    half = len(text) // 2
    return text[:len(text) - half] + following[:half]


def edit_resistance(docs: DataFrame) -> DataFrame:
    """How well fingerprints survive an edit: the columns of ``EDITS_SCHEMA`` for every document.

    The edit replaces the second half of each text by the start of the next
    document's, in descending order of ``doc_id`` (the last is followed by the
    first).  ``near_edited`` is the likeness to the edited text, ``near_next``
    that to the next document.  Null texts count as empty.  Documents without
    ``doc_id`` come last; rows that share a ``doc_id`` follow each other by text.

    Documents are dealt into ranges of ``doc_id``.  Each range also gets a copy
    of the document that follows it, so it is read through once, in order, and
    needs nothing from other ranges.
    """
    docs = docs.select(F.coalesce(F.col("doc_id"), F.lit(-(1 << 63))).cast("long").alias("key"),
                       F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    spark = docs.sparkSession
    n = docs.count()
    if not n:
        return spark.createDataFrame([], EDITS_SCHEMA)
    parts = min(-(-n // RANGE_DOCS), MOST_RANGES)
    shares = [i / parts for i in range(1, parts)]
    borders = sorted(set(docs.stat.approxQuantile("key", shares, 0.1 / parts))) if shares else []
    ranges = Bucketizer(splits=[-float("inf"), *(borders or [0.0]), float("inf")], inputCol="place", outputCol="range").transform(
        docs.withColumn("place", F.col("key").cast("double"))).drop("place")
    # One row for each range: its first document follows the last one of the range above.
    heads = [(r["range"], r["head"]) for r in
             ranges.groupBy("range").agg(F.max("key").alias("head")).orderBy("range").collect()]
    guests = spark.createDataFrame(
        [(head, above) for (_, head), (above, _) in zip(heads, heads[1:] + heads[:1])], "key long, range double")
    copies = docs.join(F.broadcast(guests), "key").withColumn("guest", F.lit(True))
    return (
        ranges.withColumn("guest", F.lit(False)).unionByName(copies)
        .repartition(len(heads), "range")
        .sortWithinPartitions("range", "guest", F.desc("key"), "text")
        .select("doc_id", "text", "range", "guest")
        .mapInArrow(_read_through, EDITS_SCHEMA)
    )


def _read_through(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each document with the next row of its range; guests are only compared with."""
    names = [field.split()[0] for field in EDITS_SCHEMA.split(", ")]
    last = None
    for batch, _ in chunks(batches):
        found = []
        for doc_id, text, place, guest in zip(*(column.to_pylist() for column in batch.columns)):
            if last and last[3] == place:
                if guest and last[4]:
                    continue
                now = (doc_id, text, fingerprint(text.encode()), place, guest)
                edited = half_replaced(last[1], text).encode()
                mark = fingerprint(edited)
                found.append((last[0], len(last[1]), hashlib.sha256(edited).hexdigest(), last[2], mark,
                              likeness(last[2], mark), likeness(last[2], now[2])))
            else:
                now = (doc_id, text, fingerprint(text.encode()), place, guest)
            last = now
        yield pa.RecordBatch.from_pydict(dict(zip(names, map(list, zip(*found)))) if found else {n: [] for n in names},
                                         schema=_EDITS)


_EDITS = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                    ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                    ("near_edited", pa.float64()), ("near_next", pa.float64())])
