"""Pearson correlations of all pairs of columns in one pass, each over its own complete rows."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FIGURES = ["n", "mean_a", "mean_b", "square_a", "square_b", "product", "low_a", "high_a", "low_b", "high_b"]


class PairMoments:
    """Counts, means and summed deviations of every pair of columns, over rows that have both.

    ``mean[i, j]`` is the mean of column i over the rows in which j is present too, and so on.
    """

    def __init__(self, values: np.ndarray):
        present = ~np.isnan(values)
        there = present.astype(float)
        self.n = there.T @ there
        # Near zero, sums of squares keep their digits.
        center = np.nansum(values, axis=0) / np.maximum(present.sum(axis=0), 1)
        shifted = np.where(present, values - center, 0.0)
        count = np.maximum(self.n, 1)
        off = (shifted.T @ there) / count
        self.mean = off + center[:, None]
        self.square = np.maximum((shifted ** 2).T @ there - self.n * off ** 2, 0.0)
        self.product = shifted.T @ shifted - self.n * off * off.T
        rows = [values[present[:, j]] for j in range(values.shape[1])]
        self.low = np.stack([np.fmin.reduce(r, axis=0, initial=np.inf) for r in rows], axis=1)
        self.high = np.stack([np.fmax.reduce(r, axis=0, initial=-np.inf) for r in rows], axis=1)

    def add(self, other: PairMoments) -> None:
        n = self.n + other.n
        share = other.n / np.maximum(n, 1)
        step = other.mean - self.mean
        self.square += other.square + step ** 2 * self.n * share
        self.product += other.product + step * step.T * self.n * share
        self.mean = np.where(self.n > 0, self.mean + step * share, other.mean)
        self.low, self.high, self.n = np.minimum(self.low, other.low), np.maximum(self.high, other.high), n


def correlation_matrix(df: DataFrame, features: list[str], digits: int = 3) -> DataFrame:
    """``feature_a, feature_b, rows, correlation`` for each two of ``features``, in their order.

    ``rows`` counts the rows in which both are present (NaN counts as missing), and only these
    are correlated; a gap in a third column changes nothing.  Flags count as 1 and 0.  The
    correlation is null for fewer than two rows or if one of the two never varies in them.
    """
    a, b = np.triu_indices(len(features), 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        whole = None
        for batch in batches:
            if batch.num_rows:
                moments = PairMoments(np.column_stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
                if whole is None:
                    whole = moments
                else:
                    whole.add(moments)
        if whole is not None:
            figures = [whole.n[a, b], whole.mean[a, b], whole.mean[b, a], whole.square[a, b], whole.square[b, a],
                       whole.product[a, b], whole.low[a, b], whole.high[a, b], whole.low[b, a], whole.high[b, a]]
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b), *map(pa.array, figures)],
                                             names=["a", "b", *_FIGURES])

    missing = F.lit(float("nan"))
    numbers = df.select(*(F.coalesce(F.col(c).cast("double"), missing).alias(c) for c in features))
    # One row for each pair from every task.
    parts = numbers.mapInArrow(run, "a long, b long, " + ", ".join(f"{c} double" for c in _FIGURES))
    pair = Window.partitionBy("a", "b")

    def off(side: str):
        return F.col(f"mean_{side}") - F.try_divide(F.sum(F.col("n") * F.col(f"mean_{side}")).over(pair), F.sum("n").over(pair))

    sums = parts.withColumns({"off_a": off("a"), "off_b": off("b")}).groupBy("a", "b").agg(
        F.sum("n").cast("long").alias("rows"),
        F.sum(F.col("square_a") + F.when(F.col("n") > 0, F.col("n") * F.col("off_a") ** 2).otherwise(0)).alias("aa"),
        F.sum(F.col("square_b") + F.when(F.col("n") > 0, F.col("n") * F.col("off_b") ** 2).otherwise(0)).alias("bb"),
        F.sum(F.col("product") + F.when(F.col("n") > 0, F.col("n") * F.col("off_a") * F.col("off_b")).otherwise(0)).alias("ab"),
        (F.min("low_a") < F.max("high_a")).alias("a_varies"), (F.min("low_b") < F.max("high_b")).alias("b_varies"))
    names = df.sparkSession.createDataFrame(
        [(int(i), int(j), features[i], features[j]) for i, j in zip(a, b)],
        "a long, b long, feature_a string, feature_b string")
    varies = (F.col("rows") > 1) & F.col("a_varies") & F.col("b_varies")
    return names.join(sums, ["a", "b"], "left").select(
        "feature_a", "feature_b", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"),
        F.when(varies, F.round(F.try_divide(F.col("ab"), F.sqrt("aa") * F.sqrt("bb")), digits)).alias("correlation"))
