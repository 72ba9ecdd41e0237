"""Exact quantiles without holding a whole group in one task.

Spark's exact ``percentile`` aggregate keeps every distinct value of a group
in one buffer, which a hot group or a global quantile over a large table
cannot afford.  This operator narrows down where each wanted rank lies:

1. a mergeable quantile sketch gives splitting values for every group;
2. the rows between, and at, the splitting values are counted exactly, which
   tells in which of these parts each wanted rank lies;
3. a part with one distinct value is the answer, a part with few rows is sorted,
   and a larger one is split again as a group of its own.

The first splitting values lie just below and above the wanted ranks, so a part
holds a few thousandths of its group.  A sketch that is off costs another round.
Results equal linear-interpolation quantiles over the sorted values, as in
pandas.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.operators.lookups import broadcast_if_bounded
from lodgewise.sources.store import shared_root

DEFAULT_ACCURACY = 10_000
_MARGIN = 3.0  # distance of the first splits from a rank, in units of the sketch's relative rank error
# A part with so many rows or fewer is sorted by one task.
FEW_ROWS = 100_000
_EVEN_SPLITS = [i / 32 for i in range(1, 32)]


def _saved(df: DataFrame) -> DataFrame:
    shared_root(df.sparkSession)
    return df.checkpoint()


def _part_of(count: int) -> Column:
    """The number of the part that ``v`` lies in: even between two of the splits ``s0, s1, ...``, odd at one."""
    return sum((F.when(F.col("v") > F.col(f"s{i}"), 2).when(F.col("v") == F.col(f"s{i}"), 1).otherwise(0)
                for i in range(count)), F.lit(0))


def _split(rows: DataFrame, wanted: DataFrame, sketch: DataFrame, keys: list[str],
           count: int) -> tuple[DataFrame, DataFrame]:
    """Splits each group of ``rows(keys, v)`` and finds the part of every rank in ``wanted(keys, target, rank)``.

    ``sketch(keys, splits)`` has ``count`` splitting values for each group.  Returns the rows, and the wanted
    ranks, by their new part, with its size and its least and greatest value.  Only rows of parts that hold a
    wanted rank and more than one value are left.
    """
    splits = broadcast_if_bounded(sketch.select(*keys, *(F.col("splits")[i].alias(f"s{i}") for i in range(count))))
    placed = rows.join(splits, keys).select(
        *keys, "v", (F.col("part") * (2 * count + 1) + _part_of(count)).alias("next"))
    # A few parts for each group.
    so_far = Window.partitionBy(*keys).orderBy("next")
    sizes = placed.groupBy(*keys, "next").agg(
        F.count("*").alias("size"), F.min("v").alias("low"), F.max("v").alias("high")
    ).withColumn("start", F.sum("size").over(so_far) - F.col("size"))
    inside = (F.col("rank") >= F.col("start")) & (F.col("rank") < F.col("start") + F.col("size"))
    found = _saved(wanted.join(sizes, keys).where(inside).withColumn("rank", F.col("rank") - F.col("start"))
                   .drop("start", "part").withColumnRenamed("next", "part"))
    mixed = broadcast_if_bounded(found.where("low < high").select(*keys).distinct())
    return placed.drop("part").withColumnRenamed("next", "part").join(mixed, keys, "left_semi"), found


def exact_quantiles(df: DataFrame, value: str, probs: list[float], groups: list[str] | None = None,
                    accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """``groups..., n, q0, q1, ...``: the exact quantile of ``value`` at each prob per group.

    NULL and NaN values are skipped and ``n`` counts the rest; groups
    without values give no row.
    """
    names = groups or ["_all"]
    keys = [*names, "part"]
    rows = df.select(*([F.col(g) for g in groups] if groups else [F.lit(0).alias("_all")]),
                     F.lit(0).cast("long").alias("part"), F.col(value).cast("double").alias("v"))
    rows = rows.where(F.col("v").isNotNull() & ~F.isnan("v"))
    margin = _MARGIN / accuracy
    edges = [min(1.0, max(0.0, q + side)) for q in probs for side in (-margin, margin)]
    sketch = _saved(rows.groupBy(*keys).agg(
        F.count("*").alias("n"), F.percentile_approx("v", edges, accuracy).alias("splits")))
    place = [(F.col("n") - 1) * F.lit(q) for q in probs]
    # The ranks on both sides of each quantile, counted from 0.
    ranks = F.array(*(side(p).cast("long") for p in place for side in (F.floor, F.ceil)))
    wanted = sketch.select(*keys, F.posexplode(ranks).alias("target", "rank"))

    rows, found = _split(rows, wanted, sketch.drop("n"), keys, len(edges))
    answers = []
    while True:
        answers.append(found.where("low = high").select(*names, "target", F.col("low").alias("v")))
        many = found.where((F.col("low") < F.col("high")) & (F.col("size") > FEW_ROWS))
        last = many.isEmpty()
        few = found.where((F.col("low") < F.col("high")) & (F.col("size") <= FEW_ROWS))
        order = Window.partitionBy(*keys).orderBy("v").rowsBetween(Window.unboundedPreceding, 0)
        sorted_rows = rows if last else rows.join(few.select(*keys).distinct(), keys, "left_semi")
        counted = (
            sorted_rows.groupBy(*keys, "v").agg(F.count("*").alias("times")).withColumn("end", F.sum("times").over(order)))
        at = (F.col("rank") < F.col("end")) & (F.col("rank") >= F.col("end") - F.col("times"))
        answers.append(few.join(counted, keys).where(at).select(*names, "target", "v"))
        if last:
            break
        rows = _saved(rows.join(many.select(*keys).distinct(), keys, "left_semi"))
        splits = rows.groupBy(*keys).agg(F.percentile_approx("v", _EVEN_SPLITS, accuracy).alias("splits"))
        rows, found = _split(rows, many.select(*keys, "target", "rank"), _saved(splits), keys, len(_EVEN_SPLITS))

    wide = reduce(DataFrame.unionByName, answers).groupBy(*names).agg(*(
        F.max(F.when(F.col("target") == i, F.col("v"))).alias(f"v{i}") for i in range(2 * len(probs))))

    # Linear interpolation in the form numpy uses, from the nearer end.
    def between(i: int) -> Column:
        low, high, share = F.col(f"v{2 * i}"), F.col(f"v{2 * i + 1}"), place[i] - F.floor(place[i])
        return F.when(share >= 0.5, high - (high - low) * (1 - share)).otherwise(low + (high - low) * share)

    out = sketch.select(*names, "n").join(wide, names)
    return out.select(*(groups or []), "n", *(between(i).alias(f"q{i}") for i in range(len(probs))))
