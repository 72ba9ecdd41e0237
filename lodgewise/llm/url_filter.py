"""URL filter: host and path rules, and a character model for the URLs they leave open.

URLs that a rule accepts or rejects are examples.  One Markov model of
variable order is counted for each side: a character's probability in its
longest seen context is smoothed by the shorter ones.  A URL goes by the
difference of its log-likelihoods, divided by its length, against a threshold
set on examples that the models have not seen.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from lodgewise.llm.components import saved
from lodgewise.llm.text_arrays import chunks, map_batches


@dataclass(frozen=True)
class Rule:
    """Fits ``host`` and its subdomains where the path starts with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)
LONGEST_CONTEXT = 5
# A byte and its context are one number: the bytes, the last one lowest, and above them how many there are.
SIZE_BIT = 48
# Log-likelihoods are summed as whole numbers of this fraction, so that their order doesn't matter.
LOG_STEPS = 1 << 32
SMOOTHING = 2.0
# One example in so many is kept from the models to set the threshold.
HELD_OUT = 5
SCORE_STEPS = 200


def host_of(url: Column) -> Column:
    """The host in lower case (A-Z only); empty without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to a query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def matched_rule(host: Column, path: Column, rules: Sequence[Rule]) -> Column:
    """``struct(name, verdict)`` of the longest rule that fits, or null."""
    by_length = sorted(rules, key=lambda rule: -len(rule.name))
    return F.coalesce(F.lit(None).cast("struct<name:string,verdict:string>"), *(
        F.when(((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path),
               F.struct(F.lit(rule.name).alias("name"), F.lit(rule.verdict).alias("verdict")))
        for rule in by_length))


def _grams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``row, accepted, gram`` for every byte of the addresses, with the longest context it has."""
    for batch, texts in chunks(batches, "address"):
        sizes = np.diff(texts.ends)
        at = np.arange(len(texts.data))
        inside = at - np.repeat(texts.ends[:-1], sizes)
        gram = (np.minimum(inside, LONGEST_CONTEXT) + 1) << SIZE_BIT
        for back in range(LONGEST_CONTEXT + 1):
            here = at[inside >= back]
            gram[here] |= texts.data[here - back].astype(np.int64) << (8 * back)
        source = pa.array(np.repeat(np.arange(len(texts)), sizes))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0).take(source), batch.column(1).take(source), pa.array(gram)], names=["row", "accepted", "gram"])


def _weights(grams: DataFrame) -> DataFrame:
    """``gram, weight``: log-likelihood when accepted less that when rejected, in ``LOG_STEPS``.

    Counts are exact, for each side, context and byte; the tables grow with the distinct grams.
    """
    sides = ("accepted", "rejected")
    counted = saved(grams.groupBy("gram").agg(
        F.count_if(F.col("accepted")).alias("accepted"), F.count_if(~F.col("accepted")).alias("rejected")))
    parts = counted.withColumn(
        "size", F.explode(F.sequence(F.lit(1), F.shiftright("gram", SIZE_BIT).cast("int")))
    ).withColumn("part", F.expr(f"(gram & (shiftleft(1L, 8 * size) - 1)) | shiftleft(CAST(size AS BIGINT), {SIZE_BIT})"))
    # Parts that differ in the last byte only share a context, 256 at most.
    context = Window.partitionBy(F.shiftright("part", 8))
    counts = parts.groupBy("part").agg(*(F.sum(side).alias(side) for side in sides)).select(
        "part", *sides, *(F.sum(side).over(context).alias(f"all_{side}") for side in sides))
    by_size = parts.select("gram", "size", "part").join(counts, "part").groupBy("gram").agg(
        F.sort_array(F.collect_list(F.struct("size", *sides, *(f"all_{side}" for side in sides)))).alias("found"))

    def log_chance(side: str) -> Column:
        return F.log(F.aggregate("found", F.lit(1 / 256), lambda chance, count: (
            (count[side] + SMOOTHING * chance) / (count[f"all_{side}"] + SMOOTHING))))

    return by_size.select("gram", F.round((log_chance("accepted") - log_chance("rejected")) * LOG_STEPS)
                          .cast("long").alias("weight"))


def filter_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """``page_id, host, path, rule, verdict, score`` for every row of ``pages``.

    ``rule`` is the longest rule that fits and gives the verdict.  Without one
    the models decide by ``score``; a score at the threshold is allowed.  Null
    URLs and those without ``://`` have an empty host and path and are judged
    by the models as an empty text, with a score of 0.  If the rules give no
    accepted or no rejected example, URLs without a rule are allowed.  Other
    columns are ignored, and repeated rows each get their own answer.
    """
    host, path = host_of(F.col("url")), path_of(F.col("url"))
    address = F.concat("host", "path")
    held_out = F.pmod(F.xxhash64(address), F.lit(HELD_OUT)) == 0
    judged = saved(
        pages.select("page_id", host.alias("host"), path.alias("path"))
        .withColumn("rule", matched_rule(F.col("host"), F.col("path"), rules))
        .withColumn("held_out", held_out).withColumn("row", F.monotonically_increasing_id()))
    accepted = F.col("rule.verdict") == "allow"
    grams = map_batches(judged.select("row", F.when(~F.col("held_out"), accepted).alias("accepted"), address.alias("address")),
                        _grams, "row long, accepted boolean, gram long")
    scores = grams.select("row", "gram").join(_weights(grams), "gram").groupBy("row").agg(
        (F.sum("weight") / F.count("weight") / LOG_STEPS).alias("score"))
    scored = saved(judged.join(scores, "row", "left").withColumn("score", F.coalesce("score", F.lit(0.0))))
    steps = scored.where("held_out and rule is not null").groupBy(
        accepted.cast("int").alias("accepted"), F.round(F.col("score") * SCORE_STEPS).cast("long").alias("step")
    ).count().toPandas()
    by_model = F.when(F.col("score") >= best_threshold(steps), "allow").otherwise("block")
    return scored.select("page_id", "host", "path", F.col("rule.name").alias("rule"),
                         F.coalesce("rule.verdict", by_model).alias("verdict"), "score")


def best_threshold(steps) -> float:
    """The score that splits held-out examples best, each side weighing the same.

    ``steps`` counts examples by ``accepted`` and ``step``, the score times ``SCORE_STEPS``.
    """
    sides = [steps[steps["accepted"] == side] for side in (0, 1)]
    if not all(len(side) for side in sides):
        return -np.inf
    tries = np.unique(steps["step"])
    right = [sum((side["count"] * ((side["step"] >= t) == bool(accepted))).sum() / side["count"].sum()
                 for accepted, side in enumerate(sides)) for t in tries]
    best = int(np.argmax(right))
    # Halfway to the next lower score, as far from either side as the examples allow.
    return float((tries[best] + tries[max(best - 1, 0)]) / 2 / SCORE_STEPS)
