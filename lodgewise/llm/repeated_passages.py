"""Passages that occur again anywhere in a corpus, found and removed exactly.

A passage counts as repeated if it holds a string of ``WINDOW`` bytes that also
starts earlier in the corpus.  Every window picks an anchor, the least of the
hashed short strings inside it, so equal windows pick equal anchors, and
neighbouring windows with one anchor form a segment.  Equal segments are
settled by their first occurrence.  Segments that share an anchor but differ
(the edges of a repeated passage) have their suffix orders merged, which shows
the windows they have in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from lodgewise.llm.components import written
from lodgewise.llm.suffix_merge import equal_windows
from lodgewise.llm.text_arrays import U64, Texts, chunks, gram_hashes, mixed, prefix_hashes, span_hashes, text_column, map_batches

WINDOW = 100
ANCHOR = 32
STRETCH_BYTES = 2 << 20
# Segments are merged in groups of whole anchors of about this size.
MERGED_BYTES = 1 << 16
# An anchor shared by more different segments than this is settled window by window.
CROWD = 2_000

SEGMENTS = "anchor long, content long, doc_id long, start long, stop long, settled boolean"


def segments(texts: Texts, sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First and last window of every segment, its text and its anchor's hash, in order of place."""
    grams = gram_hashes(sums, ANCHOR)
    n = len(texts.data) - WINDOW + 1
    if n <= 0:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    # The place in the low bits makes the leftmost of equal hashes the least.
    least = (grams & U64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
    reach, wanted = 1, WINDOW - ANCHOR + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchors = (least & U64(0xFFFFFFFF)).astype(np.int64)[:n]
    sizes = np.diff(texts.ends)
    valid = np.zeros(n + WINDOW, dtype=np.int64)
    long = sizes >= WINDOW
    np.add.at(valid, texts.ends[:-1][long], 1)
    np.add.at(valid, texts.ends[1:][long] - WINDOW + 1, -1)
    valid = np.cumsum(valid)[:n] > 0
    opens = valid.copy()
    opens[1:] &= ~valid[:-1] | (anchors[1:] != anchors[:-1])
    opens[texts.ends[:-1][long]] = True
    firsts = np.flatnonzero(opens)
    which = np.searchsorted(texts.ends, firsts, side="right") - 1
    lasts = np.minimum(np.append(firsts[1:], n + WINDOW), texts.ends[1:][which] - WINDOW + 1) - 1
    return firsts, lasts, which, grams[anchors[firsts]]


def _joined(doc: np.ndarray, starts: np.ndarray, stops: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping and touching spans of each document as one; spans come by document and start."""
    if not len(doc):
        return doc, starts, stops
    shift = np.cumsum(np.append(0, doc[1:] != doc[:-1])) * (int(stops.max()) + 2)
    reach = np.maximum.accumulate(stops + shift)
    heads = np.flatnonzero(np.append(True, (starts + shift)[1:] > reach[:-1]))
    return doc[heads], starts[heads], (reach - shift)[np.append(heads[1:], len(doc)) - 1]


def _segments_of(docs: DataFrame) -> DataFrame:
    """Segments of all documents, and spans already known to be repeated (``settled``).

    Of equal segments in a stretch of documents only the first goes on; the
    others have an earlier copy.  So a passage that very many documents share
    leaves the task as one row.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches, size=STRETCH_BYTES):
            sums = prefix_hashes(texts.data)
            firsts, lasts, which, anchors = segments(texts, sums)
            doc = np.asarray(batch.column(0), dtype=np.int64)[which]
            starts = firsts - texts.ends[which]
            stops = lasts - texts.ends[which] + WINDOW
            content = span_hashes(sums, firsts, lasts + WINDOW)
            order = np.lexsort((starts, doc))
            code, _ = pd.factorize(content[order])
            example = np.empty(len(order), dtype=np.int64)
            example[code[::-1]] = order[::-1]
            owner = np.empty(len(order), dtype=np.int64)
            owner[order] = example[code]
            again = (doc != doc[owner]) | (starts != starts[owner])
            repeated = order[again[order]]
            known = _joined(doc[repeated], starts[repeated], stops[repeated])
            fresh = np.flatnonzero(~again)
            for columns, settled in (
                ((anchors[fresh].view(np.int64), content[fresh].view(np.int64), doc[fresh], starts[fresh], stops[fresh]), False),
                ((mixed(known[0].astype(np.uint64)).view(np.int64), known[0], *known), True),
            ):
                arrays = [*map(pa.array, columns), pa.array(np.full(len(columns[0]), settled))]
                yield pa.RecordBatch.from_arrays(arrays, names=[c.split()[0] for c in SEGMENTS.split(", ")])

    return map_batches(docs.where("doc_id is not null"), run, SEGMENTS)


def _settled(rows: DataFrame) -> DataFrame:
    """Marks rows with an equal segment before them, and drops anchors that occur only once.

    Of what is left unmarked, ``crowd`` segments share the anchor.
    """
    same = Window.partitionBy("anchor", "settled", "content").orderBy("doc_id", "start")
    anchor = Window.partitionBy("anchor", "settled")
    place = F.struct("doc_id", "start")
    return (
        rows.repartition("anchor")
        .withColumn("repeated", F.col("settled") | (F.first(place).over(same) != place))
        .withColumn("crowd", F.sum(F.when(F.col("repeated"), 0).otherwise(1)).over(anchor))
        .where("repeated or crowd > 1")
        .select("anchor", "doc_id", "start", "stop", "repeated", "crowd")
    )


PIECES = "anchor long, doc_id long, start long, stop long, piece binary"


def _pieces(open_segments: DataFrame, docs: DataFrame) -> DataFrame:
    """The bytes of segments that share an anchor with different ones.

    Where an anchor is crowded, each window is a row of its own, with its hash
    as its anchor and without bytes.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            rows: list[tuple] = []
            for i, (doc_id, found) in enumerate(zip(batch.column(0).to_pylist(), batch.column(2).to_pylist())):
                text = texts.raw(i)
                for segment in found:
                    start, stop = segment["start"], segment["stop"]
                    if not segment["crowded"]:
                        rows.append((segment["anchor"], doc_id, start, stop, text[start:stop]))
                    else:
                        sums = prefix_hashes(np.frombuffer(text[start:stop], np.uint8))
                        rows += [(key, doc_id, at, at + WINDOW, None) for at, key in
                                 enumerate(gram_hashes(sums, WINDOW).view(np.int64).tolist(), start)]
            columns = list(zip(*rows)) or [()] * 5
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(column, pa.int64()) for column in columns[:4]), pa.array(columns[4], pa.binary())],
                names=["anchor", "doc_id", "start", "stop", "piece"])

    wanted = open_segments.groupBy("doc_id").agg(
        F.collect_list(F.struct("anchor", "start", "stop", (F.col("crowd") > CROWD).alias("crowded"))).alias("found"))
    return docs.select("doc_id", "text").join(wanted, "doc_id").mapInArrow(run, PIECES)


def _shared_windows(doc: np.ndarray, start: np.ndarray, pieces: Texts) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Spans of the pieces made of windows that another piece, or the same one, holds earlier."""
    half = pieces.ends[max(1, len(pieces) // 2)]
    places, group = equal_windows([x for x in (pieces.data[:half], pieces.data[half:]) if len(x)], WINDOW)
    piece = np.searchsorted(pieces.ends, places, side="right") - 1
    inside = places + WINDOW <= pieces.ends[1:][piece]
    places, group, piece = places[inside], group[inside], piece[inside]
    doc, start = doc[piece], start[piece] + places - pieces.ends[piece]
    order = np.lexsort((start, doc, group))
    doc, start, group = doc[order], start[order], group[order]
    first = np.maximum.accumulate(np.where(np.append(True, group[1:] != group[:-1]), np.arange(len(group)), 0))
    again = np.flatnonzero((doc != doc[first]) | (start != start[first]))
    again = again[np.lexsort((start[again], doc[again]))]
    return _joined(doc[again], start[again], start[again] + WINDOW)


def _merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans among pieces that come ordered by anchor."""

    def spans(held: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(held).combine_chunks().to_batches()[0]
        found = _shared_windows(np.asarray(rows.column(1)), np.asarray(rows.column(2)), text_column(rows.column(4)))
        return pa.RecordBatch.from_arrays(list(map(pa.array, found)), names=["doc_id", "start", "stop"])

    held: list[pa.RecordBatch] = []
    size, last = 0, None
    for batch in batches:
        anchors = np.asarray(batch.column(0))
        ends = text_column(batch.column(4)).ends
        heads = np.flatnonzero(np.append(True, anchors[1:] != anchors[:-1])) if len(anchors) else []
        begun = 0
        for head in heads:
            if anchors[head] != last and size + ends[head] - ends[begun] >= MERGED_BYTES:
                yield spans([*held, batch.slice(begun, head - begun)])
                held, size, begun = [], 0, int(head)
            last = anchors[head]
        held.append(batch.slice(begun))
        size += int(ends[-1] - ends[begun])
    if size:
        yield spans(held)


def repeated_spans(docs: DataFrame) -> DataFrame:
    """``doc_id, start, stop``: byte spans whose every byte lies in a repeated string.

    Spans may overlap.  A string is repeated if it is ``WINDOW`` bytes long and
    also starts in a document of smaller ``doc_id``, or earlier in the same
    one.  Rows that share a ``doc_id`` and text count as one document; rows
    without ``doc_id`` are compared with nothing.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    found = written(_settled(_segments_of(docs)))
    pieces = written(_pieces(found.where("not repeated"), docs))
    span = ("doc_id", "start", "stop")
    merged = (pieces.where("piece is not null").repartition("anchor").sortWithinPartitions("anchor")
              .mapInArrow(_merged, "doc_id long, start long, stop long"))
    crowded = _settled(pieces.where("piece is null").select(
        "anchor", F.col("anchor").alias("content"), *span, F.lit(False).alias("settled")))
    return (found.where("repeated").select(*span).unionByName(merged)
            .unionByName(crowded.where("repeated").select(*span)))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """All rows and columns of ``docs``, with three more: what is left of ``text``, and how much went.

    ``kept`` (binary) holds the bytes outside all repeated spans, ``n_removed``
    how many bytes those cover, and ``n_spans`` how many separate runs they
    form.  Texts are judged as given, not by what is left of others.  A null
    text has an empty ``kept``.  Columns of these names in ``docs`` are replaced.
    """
    docs = docs.drop("kept", "n_removed", "n_spans")
    schema = T.StructType(list(docs.schema.fields)).add("n_removed", "long").add("n_spans", "long").add("kept", "binary")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, texts in chunks(batches):
            kept, removed, runs = [], [], []
            for i, spans in enumerate(batch.column(batch.num_columns - 1).to_pylist()):
                text, at, gone, n = texts.raw(i), 0, 0, 0
                parts, end = [], -1
                for span in sorted(spans or (), key=lambda s: s["start"]):
                    if span["start"] > end:
                        parts.append(text[at:span["start"]])
                        n += 1
                    gone += max(0, span["stop"] - max(end, span["start"]))
                    at = end = max(end, span["stop"])
                kept.append(b"".join([*parts, text[at:]]))
                removed.append(gone)
                runs.append(n)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(removed, pa.int64()), pa.array(runs, pa.int64()), pa.array(kept, pa.binary())],
                names=schema.names)

    spans = repeated_spans(docs).groupBy(F.col("doc_id").alias("_repeats_of")).agg(
        F.collect_list(F.struct("start", "stop")).alias("_repeats"))
    return docs.join(spans, docs["doc_id"] == spans["_repeats_of"], "left").drop("_repeats_of").mapInArrow(run, schema)


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents, all of them, with repeated spans cut out of ``text``.

    A character that a cut divides goes as a whole.  Texts without repeats,
    null ones too, stay as they are.
    """
    rest = F.translate(F.make_valid_utf8(F.col("kept").cast("string")), "\ufffd", "")
    # Other columns go under numbered names, which can't clash with what is added.
    names = {name: name if name in ("doc_id", "text") else f"_{i}" for i, name in enumerate(docs.columns)}
    cut = remove_repeats(docs.withColumnsRenamed(names)).withColumn(
        "text", F.when(F.col("n_removed") > 0, rest).otherwise(F.col("text")))
    return cut.select(*(F.col(new).alias(old) for old, new in names.items()))
