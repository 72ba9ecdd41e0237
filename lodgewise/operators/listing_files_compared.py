"""Checks and repairs that set the rows of one listing file against the rest."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.functions.columns import match_key, nan_free
from lodgewise.operators.lookups import broadcast_if_bounded
from lodgewise.operators.quantiles import exact_quantiles
from lodgewise.schemas import LISTING_COLUMNS
from lodgewise.sources.store import shared_root

# Features whose values tell a file's currency, unit or scale.
DRIFT_FEATURES = [
    "realSum", "person_capacity", "cleanliness_rating", "guest_satisfaction_overall", "bedrooms", "dist",
    "metro_dist", "attr_index", "attr_index_norm", "rest_index", "rest_index_norm",
]


def _finite(c: str) -> Column:
    return F.coalesce(F.abs(c) < float("inf"), F.lit(False))


def repair_listing_rows(listing_rows: DataFrame) -> DataFrame:
    """Listing rows with exchanged coordinates put right and one spelling for each room-type label.

    A row's coordinates are exchanged if that brings it nearer to its file's centre, the median
    latitude and longitude of the file's finite coordinates.  Labels that differ only in case and
    surrounding white space take the spelling with the most rows, ties the first in binary order.
    ``coordinates_swapped`` and ``label_changed`` mark what was changed.  NaN becomes null.
    """
    rows = nan_free(listing_rows.select("src_file", "row_index", *LISTING_COLUMNS))
    placed = _finite("lat") & _finite("lng")
    middle = [exact_quantiles(rows.where(placed), c, [0.5], ["src_file"]).select("src_file", F.col("q0").alias(f"mid_{c}"))
              for c in ("lat", "lng")]
    centres = broadcast_if_bounded(middle[0].join(middle[1], "src_file"))
    # Exchanging shortens the way to the centre exactly if the row and the centre
    # disagree on which of the two coordinates is the greater one.
    swapped = placed & F.coalesce(
        ((F.col("lat") > F.col("lng")) & (F.col("mid_lat") < F.col("mid_lng")))
        | ((F.col("lat") < F.col("lng")) & (F.col("mid_lat") > F.col("mid_lng"))), F.lit(False))

    spellings = rows.where("room_type is not null").groupBy("room_type").agg(F.count("*").alias("n")).withColumn(
        "label", match_key("room_type"))
    usual = spellings.groupBy("label").agg(F.min(F.struct(-F.col("n"), "room_type")).alias("first"))
    labels = broadcast_if_bounded(
        spellings.join(usual, "label").select("room_type", F.col("first.room_type").alias("usual_label")))
    return (
        rows.join(centres, "src_file", "left").join(labels, "room_type", "left")
        .withColumn("coordinates_swapped", swapped)
        .withColumn("label_changed", F.coalesce(F.col("room_type") != F.col("usual_label"), F.lit(False)))
        .withColumns({"room_type": F.col("usual_label"),
                      "lat": F.when(F.col("coordinates_swapped"), F.col("lng")).otherwise(F.col("lat")),
                      "lng": F.when(F.col("coordinates_swapped"), F.col("lat")).otherwise(F.col("lng"))})
        .select("src_file", "row_index", *LISTING_COLUMNS, "coordinates_swapped", "label_changed")
    )


def _starts(counts: DataFrame, keys: list[str], name: str) -> DataFrame:
    """For each group and range of values, how many of the group's values lie in earlier ranges."""
    earlier = Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return broadcast_if_bounded(counts.groupBy(*keys, "part").agg(F.sum("n").alias("held")).select(
        *keys, "part", F.coalesce(F.sum("held").over(earlier), F.lit(0)).alias(name)))


def _ranked(counts: DataFrame) -> DataFrame:
    """``counts`` with the number of values before and up to ``v``, in the file and in all files.

    ``part`` numbers ranges of ``v`` in ascending order.  Each range is summed by itself and starts
    from the total of those before it, so no task sorts all values of a feature.  One shuffle serves
    all three sums.
    """
    key, within = ["feature", "src_file"], ["feature", "part"]
    summed = counts.repartition(*within).withColumns({
        "all_inside": F.sum("n").over(Window.partitionBy(*within).orderBy("v")),
        "equal": F.sum("n").over(Window.partitionBy(*within, "v")),
        "inside": F.sum("n").over(Window.partitionBy(*within, "src_file").orderBy("v"))})
    return (
        summed.join(_starts(counts, ["feature"], "all_start"), within).join(_starts(counts, key, "start"), [*key, "part"])
        .withColumns({"all_upto": F.col("all_start") + F.col("all_inside"), "upto": F.col("start") + F.col("inside")})
        .select(*key, "part", "v", "n", "all_upto", (F.col("all_upto") - F.col("equal")).alias("all_before"),
                "upto", (F.col("upto") - F.col("n")).alias("before"))
    )


def listing_file_drift(listing_rows: DataFrame) -> DataFrame:
    """Each file's values of each feature compared with those of all other files.

    ``src_file, feature, file_values, other_values, file_median, other_median, gap``: the numbers of
    values, their exact medians and the greatest distance between the two cumulative shares (0 for
    equal distributions, 1 for ones that don't overlap).  Null and NaN are no values; a median or gap
    that lacks values is null.
    """
    shared_root(listing_rows.sparkSession)
    cells = nan_free(listing_rows.select("src_file", *(F.col(c).cast("double").alias(c) for c in DRIFT_FEATURES))).unpivot(
        ["src_file"], DRIFT_FEATURES, "feature", "v")
    key = ["feature", "src_file"]
    counts = cells.groupBy(*key, "v").agg(F.count("*").alias("n")).repartitionByRange("feature", "v").withColumn(
        "part", F.spark_partition_id()).checkpoint()
    sizes = counts.groupBy(*key).agg(F.sum(F.when(F.col("v").isNotNull(), F.col("n")).otherwise(0)).alias("file_values"))
    totals = sizes.groupBy("feature").agg(F.sum("file_values").alias("total"))
    # One row for each feature.
    sizes = broadcast_if_bounded(
        sizes.join(F.broadcast(totals), "feature").withColumn("other_values", F.col("total") - F.col("file_values")))

    values = _ranked(counts.where("v is not null")).checkpoint()
    steps = values.join(sizes, key).withColumns({
        "others_upto": F.col("all_upto") - F.col("upto"), "others_before": F.col("all_before") - F.col("before")})

    def apart(mine: str, others: str) -> Column:
        return F.abs(F.col(mine) / F.col("file_values") - F.try_divide(others, "other_values"))

    def value_at(rank: Column) -> Column:
        return F.max(F.when((F.col("before") <= rank) & (rank < F.col("upto")), F.col("v")))

    def middle(size: str) -> list[Column]:
        """The ranks, from 0, of the one or two middle values."""
        return [F.floor((F.col(size) - 1) / 2), F.floor(F.col(size) / 2)]

    # A value of the other files has its rank among them, plus this file's values below it, as its rank among all.
    found = steps.groupBy(*key).agg(
        F.greatest(F.max(apart("upto", "others_upto")), F.max(apart("before", "others_before"))).alias("gap"),
        (sum(value_at(r) / 2 for r in middle("file_values"))).alias("file_median"),
        *(F.sum(F.when(F.col("others_upto") <= r, F.col("n")).otherwise(0)).alias(f"below{i}")
          for i, r in enumerate(middle("other_values"))))
    out = sizes.join(found, key, "left").withColumns({
        f"rank{i}": F.when(F.col("other_values") > 0, r + F.coalesce(f"below{i}", F.lit(0)))
        for i, r in enumerate(middle("other_values"))}).checkpoint()
    for i in range(2):
        out = out.join(_at_ranks(values, out.select("feature", F.col(f"rank{i}").alias("rank"))).toDF(
            "feature", f"rank{i}", f"other{i}"), ["feature", f"rank{i}"], "left")
    return out.select(
        "src_file", "feature", F.col("file_values").cast("long").alias("file_values"),
        F.col("other_values").cast("long").alias("other_values"), "file_median",
        (F.col("other0") / 2 + F.col("other1") / 2).alias("other_median"), "gap")


def _at_ranks(values: DataFrame, wanted: DataFrame) -> DataFrame:
    """``feature, rank, v``: the value at each rank in ``wanted``, among all values of the feature."""
    # At most one row for each feature and range of values.
    ranges = values.groupBy("feature", "part").agg(F.min("all_before").alias("first"), F.max("all_upto").alias("end"))
    asked = wanted.where("rank is not null").distinct().join(F.broadcast(ranges), "feature").where(
        "rank >= first and rank < end").select("feature", "part", "rank", F.lit(None).cast("double").alias("v"), F.lit(1).alias("asked"))
    held = values.select("feature", "part", F.col("all_before").alias("rank"), "v", F.lit(0).alias("asked"))
    order = Window.partitionBy("feature", "part").orderBy("rank", "asked")
    return held.unionByName(asked).withColumn("v", F.last("v", ignorenulls=True).over(order)).where("asked = 1").select(
        "feature", "rank", "v")
