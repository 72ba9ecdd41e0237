"""Training batches with little padding: optimal length buckets.

Sequences are padded to the length of their bucket.  The bucket borders are
the ones that waste the fewest tokens over the whole corpus, found by dynamic
programming over its length histogram; inside a bucket, as many sequences as a
token budget allows form a batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgewise.llm import tokenizer
from lodgewise.llm.components import saved

WINDOW_TOKENS = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536
# Sequences of a bucket are dealt into lanes of about this many, each batched by itself.
LANE_SEQUENCES = 20_000


def word_count(text: Column) -> Column:
    """Words of a text, runs of characters other than ASCII white space; none for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def best_borders(lengths: np.ndarray, counts: np.ndarray, buckets: int) -> list[int]:
    """The bucket lengths that pad the given sequences least, the greatest length among them.

    ``lengths`` are distinct and ascending.
    """
    n = len(lengths)
    if not n:
        return []
    number = np.concatenate([[0], np.cumsum(counts, dtype=np.float64)])
    tokens = np.concatenate([[0], np.cumsum(counts * lengths, dtype=np.float64)])
    least = np.full(n + 1, np.inf)
    least[0] = 0
    cuts = []
    for _ in range(min(buckets, n)):
        now, cut = np.full(n + 1, np.inf), np.zeros(n + 1, dtype=np.int64)
        now[0] = 0
        for stop in range(1, n + 1):
            padding = lengths[stop - 1] * (number[stop] - number[:stop]) - (tokens[stop] - tokens[:stop])
            total = least[:stop] + padding
            cut[stop] = np.argmin(total)
            now[stop] = total[cut[stop]]
        least = now
        cuts.append(cut)
    borders, stop = [], n
    for cut in reversed(cuts):
        if stop:
            borders.append(int(lengths[stop - 1]))
            stop = int(cut[stop])
    return borders[::-1]


def pack(docs: DataFrame, length: Column | None = None, window: int = WINDOW_TOKENS,
         buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS) -> DataFrame:
    """``doc_id, piece, first_token, n_tokens, bucket_tokens, lane, batch`` for every sequence.

    ``length`` gives a document's tokens (by default its words).  A document
    longer than ``window`` becomes several sequences, its pieces; nothing is
    cut off.  Each sequence is padded to ``bucket_tokens``, and those with equal
    ``bucket_tokens``, ``lane`` and ``batch`` form one batch of at most
    ``batch_tokens`` padded tokens (one sequence at least).  Documents
    without tokens have one row with null bucket and batch.  Repeated rows are
    sequences of their own.
    """
    sized = docs.select("doc_id", (word_count(F.col("text")) if length is None else length).cast("long").alias("n"))
    last = F.greatest(F.ceil(F.col("n") / window).cast("long") - 1, F.lit(0))
    pieces = (
        sized.select("doc_id", "n", F.explode(F.sequence(F.lit(0).cast("long"), last)).alias("piece"))
        .withColumn("first_token", F.col("piece") * window)
        .select("doc_id", "piece", "first_token",
                F.least(F.col("n") - F.col("first_token"), F.lit(window)).alias("n_tokens"))
    )
    # At most one row for each length up to the window.
    histogram = pieces.where("n_tokens > 0").groupBy("n_tokens").count().orderBy("n_tokens").toPandas()
    lengths, counts = histogram["n_tokens"].to_numpy(np.int64), histogram["count"].to_numpy(np.int64)
    borders = np.array(best_borders(lengths, counts, buckets), dtype=np.int64)
    bucket = borders[np.searchsorted(borders, lengths)]
    filled = {b: int(counts[bucket == b].sum()) for b in borders}
    places = docs.sparkSession.createDataFrame(
        [(int(n), int(b), max(1, int(batch_tokens // b)), -(-filled[b] // LANE_SEQUENCES))
         for n, b in zip(lengths, bucket)],
        "n_tokens long, bucket_tokens long, room long, lanes long")
    scattered = F.xxhash64("doc_id", "piece")
    dealt = pieces.join(F.broadcast(places), "n_tokens", "left").withColumn(
        "lane", F.pmod(scattered, F.coalesce("lanes", F.lit(LANE_SEQUENCES))))
    within = Window.partitionBy("bucket_tokens", "lane").orderBy(scattered, "doc_id", "piece")
    batch = F.floor((F.row_number().over(within) - 1) / F.col("room")).cast("long")
    return dealt.withColumn("batch", batch).select(
        "doc_id", "piece", "first_token", "n_tokens", "bucket_tokens",
        F.when(F.col("bucket_tokens").isNotNull(), F.col("lane")).alias("lane"), "batch")


def pack_tokens(docs: DataFrame, rank_path: str | None = None) -> DataFrame:
    """``pack`` by the tokens that the tokenizer makes of each text.

    ``rank_path`` is the tokenizer's rank file, by default the usual one.  The
    counts are saved, so every text is encoded once.
    """
    counted = saved(tokenizer.count_tokens(docs, rank_path or tokenizer.default_ranks()))
    return pack(counted, F.col("n_tokens"))
