"""What the nearest listings of the same kind charge.

An exact search for nearest neighbours on the sphere.  The listings of a kind are dealt
into tiles, cubes that hold a few thousand of them: small ones in cities, large ones in
the country.  Each listing first looks for its neighbours in its own tile.  Only those near
an edge also visit other tiles, namely the ones that come closer than the farthest
neighbour found so far.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.functions.columns import match_key
from lodgewise.operators.lookups import broadcast_if_bounded
from lodgewise.sources.store import shared_root

EARTH_KM = 6371.0
COMPARABLES = 10
# Listings that a tile holds at most, if it can still be divided.
TILE_ROWS = 4096
# Tiles have sides of 2 ** -level earth radii.  The second range, down to a decimetre, is for
# places where even the smallest tile of the first one, less than a kilometre wide, is too full.
LEVELS = ((0, 13), (14, 26))
# Distances in earth radii that differ by less may be equal.
ROUNDING = 1e-12
# Listings that are compared with their surroundings together.
BLOCK_ROWS = 32
_AXES = ("x", "y", "z")
_KIND = ["day_type", "label"]


def _on_sphere(points: DataFrame) -> DataFrame:
    lat, lng = F.radians("lat"), F.radians("lng")
    return points.withColumns({"x": F.cos(lat) * F.cos(lng), "y": F.cos(lat) * F.sin(lng), "z": F.sin(lat)})


def _with_tiles(points: DataFrame) -> DataFrame:
    """``points`` with the number of their ``tile``, the largest cube around them that isn't too full."""
    cell, cube = [*_KIND, "cx", "cy", "cz"], [*_KIND, "level", "tx", "ty", "tz"]
    done = []
    for turn, (first, last) in enumerate(LEVELS):
        def around(cells: DataFrame) -> DataFrame:
            return cells.withColumns({f"t{a}": F.expr(f"shiftright(c{a}, {last} - level)") for a in _AXES})

        points = _on_sphere(points).withColumns({f"c{a}": F.floor(F.col(a) * 2 ** last).cast("int") for a in _AXES}).drop(*_AXES)
        cells = points.groupBy(*cell).agg(F.count("*").alias("n")).withColumn(
            "id", F.monotonically_increasing_id() * len(LEVELS) + turn).checkpoint()
        nested = around(cells.withColumn("level", F.explode(F.sequence(F.lit(first), F.lit(last)))))
        full = nested.groupBy(*cube).agg(F.sum("n").alias("n")).where(F.col("n") > TILE_ROWS).drop("n")
        smallest = nested.join(broadcast_if_bounded(full), cube, "left_semi").groupBy("id").agg(F.max("level").alias("full"))
        levels = cells.join(smallest, "id", "left").withColumn(
            "level", F.least(F.coalesce(F.col("full") + 1, F.lit(first)), F.lit(last)))
        too_full = F.lit(turn + 1 < len(LEVELS)) & F.coalesce(F.col("full") == last, F.lit(False))
        tiles = around(levels).select(*cell, F.when(~too_full, F.min("id").over(Window.partitionBy(*cube))).alias("tile"))
        placed = points.join(broadcast_if_bounded(tiles), cell).drop("cx", "cy", "cz")
        done.append(placed.where(F.col("tile").isNotNull()))
        points = placed.where(F.col("tile").isNull()).drop("tile")
        if tiles.where(F.col("tile").isNull()).isEmpty():
            break
    return done[0] if len(done) == 1 else done[0].unionByName(done[1])


def _tiles_around(points: DataFrame) -> DataFrame:
    """``own, other`` and the bounds of ``other``, for every tile that may hold neighbours of a listing in ``own``."""
    bounds = [f"{side}_{a}" for a in _AXES for side in ("low", "high")]
    boxes = _on_sphere(points).groupBy("tile", *_KIND).agg(F.count("*").alias("n"), *(
        side(a).alias(f"{name}_{a}") for a in _AXES for name, side in (("low", F.min), ("high", F.max)))).checkpoint()
    parts = int(points.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    others = boxes.withColumnsRenamed({"tile": "other", "n": "held"} | {c: f"other_{c}" for c in bounds})
    pairs = boxes.repartition(parts, "tile").join(broadcast_if_bounded(others), _KIND)

    def squares(gap) -> Column:
        return sum((F.pow(gap(*(F.col(f"{of}{side}_{a}") for of in ("", "other_") for side in ("low", "high"))), F.lit(2))
                    for a in _AXES), F.lit(0.0))

    farthest = squares(lambda low, high, to_low, to_high: F.greatest(high - to_low, to_high - low))
    nearest = squares(lambda low, high, to_low, to_high: F.greatest(F.lit(0.0), low - to_high, to_low - high))
    # A tile with enough listings bounds how far away neighbours can be.
    reach = pairs.where(F.col("held") > COMPARABLES).groupBy("tile").agg(F.sqrt(F.min(farthest)).alias("reach"))
    return pairs.where("tile != other").join(broadcast_if_bounded(reach), "tile", "left").where(
        F.sqrt(nearest) <= F.coalesce("reach", F.lit(2.0)) + ROUNDING).select(
        F.col("tile").alias("own"), "other", *(F.col(f"other_{c}").alias(c) for c in bounds))


def _places(listings: pd.DataFrame) -> np.ndarray:
    lat, lng = np.radians(listings["lat"].to_numpy()), np.radians(listings["lng"].to_numpy())
    return np.stack([np.cos(lat) * np.cos(lng), np.cos(lat) * np.sin(lng), np.sin(lat)])


def _km(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Great-circle distances between rows of latitude and longitude in degrees."""
    half = np.sin(np.radians(b - a) / 2) ** 2
    share = half[:, 0] + np.cos(np.radians(a[:, 0])) * np.cos(np.radians(b[:, 0])) * half[:, 1]
    return 2 * EARTH_KM * np.arcsin(np.minimum(1, np.sqrt(share)))


def _blocks(places: np.ndarray) -> Iterator[np.ndarray]:
    """The positions of ``places`` in blocks of a few that lie together."""
    second, first = np.argsort(np.ptp(places, axis=1))[1:]
    sides = int(np.ceil(np.sqrt(places.shape[1] / BLOCK_ROWS)))
    for strip in np.array_split(np.argsort(places[first]), sides):
        yield from np.array_split(strip[np.argsort(places[second][strip])], sides)


def _nearest(asking: pd.DataFrame, offers: pd.DataFrame, itself: bool) -> tuple[pd.DataFrame, np.ndarray]:
    """``asking`` with ``km`` and ``prices`` of the nearest ``offers``, and the straight distance to the last of them.

    With ``itself``, both tables are the same and no listing finds itself.  The distance is infinite
    for a listing with too few offers.
    """
    here, there, reach, pairs = _places(asking), _places(offers), np.empty(len(asking)), []
    enough = min(COMPARABLES + itself, len(offers)) - 1
    for block in _blocks(here):
        # The neighbours of all listings in a block lie in one ball around its centre.
        centre = here[:, block].mean(axis=1, keepdims=True)
        radius = np.sqrt(((here[:, block] - centre) ** 2).sum(axis=0).max())
        off_centre = np.sqrt(((there - centre) ** 2).sum(axis=0))
        close = np.flatnonzero(off_centre <= np.partition(off_centre, enough)[enough] + 2 * radius + 4 * ROUNDING)
        apart = sum((a[block, None] - b[close]) ** 2 for a, b in zip(here, there))
        if itself:
            apart[block[:, None] == close] = np.inf
        last = min(COMPARABLES, len(close)) - 1
        reach[block] = np.sqrt(np.partition(apart, last, axis=1)[:, last])
        who, whom = np.nonzero((apart <= ((reach[block] + ROUNDING) ** 2)[:, None]) & (apart < np.inf))
        pairs.append((block[who], close[whom]))
    who, whom = map(np.concatenate, zip(*pairs))
    km = _km(asking[["lat", "lng"]].to_numpy()[who], offers[["lat", "lng"]].to_numpy()[whom])
    price = offers["realSum"].to_numpy()[whom] + 0.0
    order = np.lexsort((price, km, who))
    who = who[order]
    near = np.arange(len(who)) - np.searchsorted(who, who) < COMPARABLES
    cuts = np.searchsorted(who[near], np.arange(len(asking) + 1)).tolist()
    km, price = km[order][near], price[order][near]
    found = [slice(*ends) for ends in zip(cuts, cuts[1:])]
    return asking.assign(km=[km[s] for s in found], prices=[price[s] for s in found]), reach


def _in_own_tile(listings: pd.DataFrame, around: pd.DataFrame) -> pd.DataFrame:
    """The nearest listings in the same tile, and the ``visits`` to other tiles that may hold nearer ones."""
    found, reach = _nearest(listings, listings, itself=True)
    here, visits = _places(listings), [[] for _ in range(len(listings))]
    for box in around.itertuples():
        gaps = (np.maximum(0, np.maximum(getattr(box, f"low_{a}") - p, p - getattr(box, f"high_{a}"))) for a, p in zip(_AXES, here))
        for i in np.flatnonzero(np.sqrt(sum(gap ** 2 for gap in gaps)) <= reach + ROUNDING):
            visits[i].append(box.other)
    return found.assign(visits=visits)


def _in_other_tile(listings: pd.DataFrame, visitors: pd.DataFrame) -> pd.DataFrame:
    if visitors.empty:
        return pd.DataFrame(columns=["id", "km", "prices"], dtype=object)
    return _nearest(visitors, listings, itself=False)[0][["id", "km", "prices"]]


def _summary(near: Column) -> dict[str, Column]:
    n, prices = F.size(near), F.sort_array(near["price"])
    middle = (F.get(prices, F.floor((n - 1) / 2).cast("int")) + F.get(prices, F.floor(n / 2).cast("int"))) / 2
    return {"comparables": n, "median_price": F.when(n > 0, middle), "farthest_km": F.when(n > 0, F.get(near, n - 1)["km"])}


def nearest_comparable_prices(listings: DataFrame) -> DataFrame:
    """Each different listing with the prices of the ten nearest others of its day type and room type.

    ``day_type, room_type, lat, lng, realSum, comparables, median_price, farthest_km``.  Distances are
    great circles, ties go to the lower price, and there is no limit to the distance.  Listings
    without a day type, a room type, a finite price or a valid location are left out.  The last two
    columns are null for a listing without others of its kind.
    """
    spark = listings.sparkSession
    shared_root(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    columns = ["day_type", "room_type", "lat", "lng", "realSum"]
    # Equal listings share a location, so one shuffle serves to drop repeats and to rank prices.
    rows = listings.where(
        F.col("day_type").isNotNull() & F.col("room_type").isNotNull() & (F.abs("realSum") < float("inf"))
        & (F.abs("lat") <= 90) & (F.abs("lng") <= 180)
    ).repartition(parts, "lat", "lng").distinct().select(*columns, match_key("room_type").alias("label"))
    here = Window.partitionBy(*_KIND, "lat", "lng").orderBy("realSum")
    so_far = here.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = [F.nth_value("realSum", i).over(so_far) for i in (COMPARABLES // 2, COMPARABLES // 2 + 1)]
    ranked = rows.withColumns({"place": F.row_number().over(here), "middle": (middle[0] + middle[1]) / 2}).withColumn(
        "id", F.monotonically_increasing_id()).checkpoint()
    # Only the cheapest listings of one location can be among the nearest.  They are what the others there compare with.
    cheapest = F.col("place") <= COMPARABLES + 1
    dearer = ranked.where(~cheapest).select(
        *columns, F.lit(COMPARABLES).alias("comparables"), F.col("middle").alias("median_price"), F.lit(0.0).alias("farthest_km"))

    points = _with_tiles(ranked.where(cheapest).drop("place", "middle")).repartition(parts, "tile").checkpoint()
    kept = points.select("id", "tile", *columns)
    schema = "id long, day_type string, room_type string, lat double, lng double, realSum double, km array<double>, prices array<double>"
    near = F.arrays_zip("km", F.col("prices").alias("price"))
    alone = F.size("visits") == 0
    first = kept.groupBy("tile").cogroup(_tiles_around(points).groupBy("own")).applyInPandas(
        lambda a, b: _in_own_tile(a.drop(columns="tile"), b), f"{schema}, visits array<long>"
    ).withColumn("near", near).withColumns(_summary(F.col("near"))).withColumn(
        "near", F.when(~alone, F.col("near"))).drop("km", "prices").checkpoint()
    visits = first.where(~alone).select("id", "lat", "lng", F.explode("visits").alias("tile"))
    second = kept.select("tile", "lat", "lng", "realSum").groupBy("tile").cogroup(visits.groupBy("tile")).applyInPandas(
        _in_other_tile, "id long, km array<double>, prices array<double>"
    ).groupBy("id").agg(F.flatten(F.collect_list(near)).alias("more"))
    merged = first.where(~alone).join(second, "id").withColumn(
        "near", F.slice(F.sort_array(F.concat("near", "more")), 1, COMPARABLES)).withColumns(_summary(F.col("near")))
    names = [*columns, "comparables", "median_price", "farthest_km"]
    return first.where(alone).select(*names).unionByName(merged.select(*names)).unionByName(dearer)
