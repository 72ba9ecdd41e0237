"""Reverse geocoding: nearest gazetteer place and country name for coordinates.

Nearest place is an exact nearest-neighbour search in planar degrees, ties to
the smallest ``place_id``, with no distance limit.

* Points are dealt into small square cells.  There are few of them, however many
  points they hold, so they are found by a map-side aggregate.
* For each cell, the places that can be nearest to any point in it are listed: those
  hardly farther from its middle than the nearest one.  The list has a few entries.
* The lists are broadcast, so each row finds its place where it is read.  Rows are
  neither shuffled nor sorted for it.

The places of a cell come from a coarser grid, where each place is copied to the 3x3
block of squares around its own.  Cells without a place that is near enough move on
to the next coarser grid, as often as it takes.

A gazetteer too large to broadcast is shuffled on the square instead, and meets the
distinct coordinate pairs of the points.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgewise.operators.lookups import broadcast_if_bounded
from lodgewise.sources.store import shared_root

# The finest cell size in degrees, and how much coarser each next grid is.
FINEST_CELL = 0.05
COARSENING = 8

# Largest replicated gazetteer (rows) that is broadcast to every task.
BROADCAST_ROW_LIMIT = 2_000_000

# Side in degrees of the cells that points are dealt into.  It grows until there are at most so many.
CELL_SIDE = 0.02
CELL_LIMIT = 1_000_000
# Points with a greater coordinate share one cell, which lists all places.
FAR_DEGREES = 1000
FAR_CELL = 2 ** 40

PLACE_COLUMNS = ("p_lat", "p_lng", "place_id", "name")


def _cell(c, size: float):
    return F.floor(c / F.lit(size)).cast("long")


def _planar_distance(dlat, dlng):
    return F.sqrt(dlat * dlat + dlng * dlng)


def _located(lat: str, lng: str) -> Column:
    return F.col(lat).isNotNull() & F.col(lng).isNotNull() & ~F.isnan(lat) & ~F.isnan(lng)


def _replicated_places(places: DataFrame, size: float, label: str) -> DataFrame:
    offsets = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    return (
        places.select(
            "place_id", "name", label,
            F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"),
            _cell(F.col("lat"), size).alias("p_ci"), _cell(F.col("lng"), size).alias("p_cj"),
        )
        .withColumn("di", F.explode(offsets))
        .withColumn("dj", F.explode(offsets))
        .select(
            (F.col("p_ci") + F.col("di")).alias("ci"),
            (F.col("p_cj") + F.col("dj")).alias("cj"),
            *PLACE_COLUMNS, label,
        )
    )


def _candidate(place: Callable[[str], Column], label: str) -> Column:
    """A place as seen from ``lat, lng``; the least one is the nearest."""
    return F.struct(
        _planar_distance(F.col("lat") - place("p_lat"), F.col("lng") - place("p_lng")).alias("distance_deg"),
        place("place_id").alias("place_id"), place("name").alias("place_name"), place(label).alias(label))


def _cell_keys(side: float) -> list[Column]:
    """The cell of ``lat, lng``; null without coordinates."""
    far = F.greatest(F.abs("lat"), F.abs("lng")) > FAR_DEGREES
    return [F.when(_located("lat", "lng"), F.when(far, F.lit(FAR_CELL)).otherwise(_cell(F.col(c), side))).alias(name)
            for c, name in (("lat", "cell_i"), ("lng", "cell_j"))]


def cell_places(points: DataFrame, places: DataFrame, label: str = "cc") -> DataFrame:
    """``side, cell_i, cell_j, near`` for each cell with points: the places that can be nearest to a point in it.

    Each place brings its column ``label``.  ``places`` must be small enough to broadcast.
    """
    side = CELL_SIDE
    while True:
        cells = points.select(*_cell_keys(side)).where("cell_i is not null").distinct().checkpoint(eager=True)
        if cells.count() <= CELL_LIMIT:
            break
        side *= COARSENING
    place = F.struct(*PLACE_COLUMNS, label)
    far = F.col("cell_i") == FAR_CELL
    everywhere = places.select(F.col("lat").alias("p_lat"), F.col("lng").alias("p_lng"), "place_id", "name", label).agg(
        F.collect_list(place).alias("near"))
    found = [cells.where(far).crossJoin(F.broadcast(everywhere))]
    pending = cells.where(~far).withColumns({
        "lat": (F.col("cell_i") + 0.5) * side, "lng": (F.col("cell_j") + 0.5) * side})
    # A point's nearest place is at most a diagonal farther from the middle of its cell than the
    # place nearest to that.  The square root of 2 is rounded up.
    diagonal = 1.4143 * side
    size = FINEST_CELL
    while size < 4 * side:
        size *= COARSENING
    if places.isEmpty():
        pending = pending.limit(0)
    while not pending.isEmpty():
        lists = _replicated_places(places, size, label).groupBy("ci", "cj").agg(F.collect_list(place).alias("around"))

        def distance(p: Column) -> Column:
            return _planar_distance(F.col("lat") - p["p_lat"], F.col("lng") - p["p_lng"])

        reach = F.array_min(F.transform("around", distance)) + diagonal
        level = pending.withColumns({"ci": _cell(F.col("lat"), size), "cj": _cell(F.col("lng"), size)}).join(
            F.broadcast(lists), ["ci", "cj"], "left").withColumn("reach", reach).select(
            *pending.columns, F.when(F.col("reach") <= size, F.filter(
                "around", lambda p: distance(p) <= F.col("reach"))).alias("near")).checkpoint(eager=True)
        found.append(level.where("near is not null").select("cell_i", "cell_j", "near"))
        pending = level.where("near is null").drop("near")
        size *= COARSENING
    return reduce(DataFrame.unionByName, found).select(F.lit(side).alias("side"), "cell_i", "cell_j", "near")


def _with_nearest(rows: DataFrame, cells: DataFrame, label: str) -> DataFrame:
    """``rows`` with ``nearest``, the place nearest to ``lat, lng`` according to ``cell_places``."""
    first = cells.select("side").first()
    keyed = rows.select("*", *_cell_keys(first.side if first else CELL_SIDE))
    nearest = F.array_min(F.transform("near", lambda p: _candidate(lambda c: p[c], label)))
    return keyed.join(F.broadcast(cells.drop("side")), ["cell_i", "cell_j"], "left").withColumn(
        "nearest", nearest).drop("cell_i", "cell_j", "near")


def _can_broadcast(places: DataFrame) -> bool:
    return 9 * places.count() <= BROADCAST_ROW_LIMIT


def nearest_place(points: DataFrame, places: DataFrame, lat: str = "lat", lng: str = "lng") -> DataFrame:
    """Nearest place for every distinct, non-null, non-NaN coordinate pair.

    Returns ``lat, lng, place_id, place_name, cc, distance_deg``, one row per pair.
    """
    shared_root(points.sparkSession)  # what is found on each grid is checkpointed there
    pairs = points.select(F.col(lat).alias("lat"), F.col(lng).alias("lng")).where(_located(lat, lng))
    gaz = places.select("place_id", "name", "cc", "lat", "lng").where(
        F.col("lat").isNotNull() & F.col("lng").isNotNull()
    )
    columns = ["lat", "lng", "place_id", "place_name", "cc", "distance_deg"]
    if _can_broadcast(gaz):
        found = _with_nearest(pairs.distinct(), cell_places(pairs, gaz), "cc")
        return found.select("lat", "lng", "nearest.*").select(*columns)

    # Each pair meets many candidate places, so the work after the shuffle is far larger than
    # the shuffled bytes suggest; a fixed partition count keeps the pairs spread.
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    answered: list[DataFrame] = []
    pending, size = pairs.distinct().repartition(parts, "lat", "lng"), FINEST_CELL
    while True:
        candidate = F.when(F.col("place_id").isNotNull(), _candidate(F.col, "cc"))
        probe = pending.withColumns({"ci": _cell(F.col("lat"), size), "cj": _cell(F.col("lng"), size)})
        best = probe.join(_replicated_places(gaz, size, "cc"), ["ci", "cj"], "left").groupBy("lat", "lng").agg(
            F.min(candidate).alias("m")).select("lat", "lng", "m.*")
        exact = F.col("distance_deg").isNotNull() & (F.col("distance_deg") <= F.lit(size))
        # The level's result is used twice (answered rows and the rest), so it
        # is materialised once in the shared checkpoint folder.
        best = best.checkpoint(eager=True)
        answered.append(best.where(exact))
        pending = best.where(~exact | F.col("distance_deg").isNull()).select("lat", "lng")
        if pending.isEmpty():
            break
        size *= COARSENING
    return reduce(DataFrame.unionByName, answered).select(*columns)


def with_signed_zeros(near: DataFrame, points: DataFrame) -> DataFrame:
    """``near`` with a row of its own for each sign of zero among the coordinates of ``points``.

    Spark groups and joins 0.0 and -0.0 as one value; exports that compare bits tell them apart.
    """
    zero = (F.col("lat") == 0) | (F.col("lng") == 0)
    signs = points.where(zero).select("lat", "lng", *(
        ((F.col(c) == 0) & F.col(c).cast("string").startswith("-")).alias(f"minus_{c}") for c in ("lat", "lng"))).distinct()
    signed = near.where(zero).join(signs, ["lat", "lng"]).withColumns({
        c: F.when(F.col(f"minus_{c}"), F.lit(-0.0)).otherwise(F.col(c) + F.lit(0.0)) for c in ("lat", "lng")})
    return near.where(~zero).unionByName(signed.select(*near.columns))


def country_name_lookup(places: DataFrame, codes: DataFrame) -> DataFrame:
    """``place_id, cc, country`` for every place; fails on an unknown or ambiguous code.

    Codes match exactly.  A code listed twice with different names, or a
    place code with no entry, raises when the result is computed.
    """
    names = codes.groupBy(F.col("alpha_2").alias("cc")).agg(
        F.min("name").alias("country"), F.count_distinct("name").alias("names"),
        F.max(F.col("name").isNull().cast("int")).alias("null_name"),
    )
    joined = places.select("place_id", "cc").join(names, "cc", "left")
    checked = F.when(
        F.col("names").isNull(),
        F.raise_error(F.concat(F.lit("unknown country code: "), F.coalesce(F.col("cc"), F.lit("NULL")))),
    ).when(
        (F.col("names") > 1) | ((F.col("names") == 1) & (F.col("null_name") == 1)),
        F.raise_error(F.concat(F.lit("country code with two names: "), F.col("cc"))),
    ).otherwise(F.col("country"))
    return joined.select("place_id", "cc", checked.alias("country"))


def geocode_points(points: DataFrame, places: DataFrame, codes: DataFrame) -> DataFrame:
    """What ``attach_places`` needs to find the nearest place of each of ``points``, and its country name.

    That is one row for each cell with points.  With a gazetteer too large to broadcast, it is one
    for each distinct coordinate pair.
    """
    countries = broadcast_if_bounded(country_name_lookup(places, codes).select("place_id", "country"))
    gaz = places.where(F.col("lat").isNotNull() & F.col("lng").isNotNull())
    if _can_broadcast(gaz):
        shared_root(points.sparkSession)
        return cell_places(points, gaz.join(countries, "place_id", "left"), "country")
    return nearest_place(points, places).join(countries, "place_id", "left")


def attach_places(rows: DataFrame, located: DataFrame) -> DataFrame:
    """Rows with the ``city, country, place_id, distance_deg`` that ``geocode_points`` found; NULLs without coordinates."""
    if "near" in located.columns:
        return _with_nearest(rows, located, "country").select(
            "*", F.col("nearest.place_name").alias("city"),
            *(F.col(f"nearest.{c}") for c in ("country", "place_id", "distance_deg"))).drop("nearest")
    keyed = located.select(
        F.col("lat").alias("_glat"), F.col("lng").alias("_glng"),
        F.col("place_name").alias("city"), "country", "place_id", "distance_deg",
    )
    cond = (F.col("lat") == F.col("_glat")) & (F.col("lng") == F.col("_glng"))
    return rows.join(keyed, cond, "left").drop("_glat", "_glng")


def moved_listings(rows: DataFrame, before: DataFrame, after: DataFrame) -> DataFrame:
    """How many ``rows`` moved from one place to another between two results of ``geocode_points``."""
    placed = rows.select("lat", "lng")
    for side, located in (("from", before), ("to", after)):
        placed = attach_places(placed, located).drop("distance_deg").withColumnsRenamed(
            {c: f"{side}_{c}" for c in ("place_id", "city", "country")})
    return placed.where(~F.col("from_place_id").eqNullSafe(F.col("to_place_id"))).groupBy(
        "from_place_id", "to_place_id", "from_city", "from_country", "to_city", "to_country"
    ).agg(F.count("*").alias("moved_rows"))
