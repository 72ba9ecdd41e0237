import math
import random

import pytest
from pyspark.sql import functions as F

from lodgewise.operators import geocode
from lodgewise.operators.geocode import attach_places, country_name_lookup, geocode_points, moved_listings, nearest_place


def _brute(points, places):
    out = {}
    for lat, lng in points:
        if lat is None or lng is None or math.isnan(lat) or math.isnan(lng):
            continue
        best = min(places, key=lambda p: (math.sqrt((lat - p[3]) ** 2 + (lng - p[4]) ** 2), p[0]))
        out[(lat, lng)] = best[0]
    return out


@pytest.mark.parametrize("broadcast_rows", [geocode.BROADCAST_ROW_LIMIT, 0])
def test_grid_join_equals_brute_force(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(geocode, "BROADCAST_ROW_LIMIT", broadcast_rows)
    rng = random.Random(7)
    places = [(i, f"P{i}", "AA", rng.uniform(30, 60), rng.uniform(-10, 30)) for i in range(300)]
    # Duplicate coordinates with a larger id: the tie goes to the smaller id.
    places.append((1000, "Twin", "AA", places[5][3], places[5][4]))
    points = [(rng.uniform(25, 65), rng.uniform(-15, 35)) for _ in range(800)]
    points += [(places[5][3], places[5][4]), (-80.0, 170.0), (900.0, 10.0), (41902.0, 12.5), (None, 1.0), (float("nan"), 2.0)]
    points += points[:50]  # repeated coordinates
    pdf = spark.createDataFrame(places, "place_id long, name string, cc string, lat double, lng double")
    qdf = spark.createDataFrame(points, "lat double, lng double")
    got = {(r.lat, r.lng): r.place_id for r in nearest_place(qdf, pdf).collect()}
    assert got == _brute(points, places)


def test_equidistant_places_pick_smallest_id(spark):
    places = spark.createDataFrame(
        [(9, "East", "AA", 0.0, 1.0), (4, "West", "AA", 0.0, -1.0)],
        "place_id long, name string, cc string, lat double, lng double")
    pts = spark.createDataFrame([(0.0, 0.0)], "lat double, lng double")
    row = nearest_place(pts, places).first()
    assert (row.place_id, row.distance_deg) == (4, 1.0)


def test_candidates_of_points_are_never_sorted(spark, monkeypatch, capsys):
    plans = []
    checkpoint = type(spark.range(1)).checkpoint
    monkeypatch.setattr(type(spark.range(1)), "checkpoint", lambda df, eager=True: plans.append(df) or checkpoint(df, eager))
    places = spark.createDataFrame([(1, "X", "AA", 0.0, 0.0)], "place_id long, name string, cc string, lat double, lng double")
    nearest_place(spark.createDataFrame([(0.0, 0.01), (0.02, 0.0)], "lat double, lng double"), places)
    plans[0].explain()
    assert "Sort" not in capsys.readouterr().out


PLACES = "place_id long, name string, cc string, lat double, lng double"


@pytest.mark.parametrize("limit", ["CELL_LIMIT", "BROADCAST_ROW_LIMIT", None])
def test_rows_get_the_place_that_a_full_search_finds(spark, monkeypatch, limit):
    if limit:
        monkeypatch.setattr(geocode, limit, 30 if limit == "CELL_LIMIT" else 0)
    rng = random.Random(3)
    places = [(i, f"P{i}", "AA", rng.uniform(40, 44), rng.uniform(-2, 2)) for i in range(200)]
    points = [(rng.uniform(40, 44), rng.uniform(-2, 2)) for _ in range(300)]
    points += [(-60.0, 100.0), (5e6, -3.0), (None, 1.0), (1.0, float("nan")), *points[:9]]
    rows = spark.createDataFrame([(i, *p) for i, p in enumerate(points)], "id long, lat double, lng double")
    codes = spark.createDataFrame([("AA", "Aland")], "alpha_2 string, name string")
    placed = attach_places(rows, geocode_points(rows, spark.createDataFrame(places, PLACES), codes)).collect()
    nearest = _brute(points, places)
    assert {r.id: r.place_id for r in placed} == {i: nearest.get(p) for i, p in enumerate(points)}
    assert len(placed) == len(points)
    assert all((r.city, r.country) == ((f"P{r.place_id}", "Aland") if r.place_id is not None else (None, None)) for r in placed)


def test_rows_are_not_shuffled_to_find_their_places(spark, capsys):
    places = spark.createDataFrame([(1, "X", "AA", 0.0, 0.0), (2, "Y", "AA", 1.0, 0.0)], PLACES)
    codes = spark.createDataFrame([("AA", "Aland")], "alpha_2 string, name string")
    rows = spark.createDataFrame([(0.0, 0.01), (0.9, 0.0)], "lat double, lng double")
    located = geocode_points(rows, places, codes)
    newer = geocode_points(rows, places.where("place_id = 2"), codes)
    attach_places(rows, located.checkpoint()).explain()
    assert "hashpartitioning" not in capsys.readouterr().out
    assert [tuple(r) for r in moved_listings(rows, located, newer).collect()] == [(1, 2, "X", "Aland", "Y", "Aland", 1)]


def test_unknown_code_fails(spark):
    places = spark.createDataFrame([(1, "X", "ZZ", 0.0, 0.0)], "place_id long, name string, cc string, lat double, lng double")
    codes = spark.createDataFrame([("AA", "Aland")], "alpha_2 string, name string")
    with pytest.raises(Exception, match="unknown country code"):
        country_name_lookup(places, codes).collect()


def test_code_lookup_is_exact(spark):
    places = spark.createDataFrame([(1, "X", "AA", 0.0, 0.0)], "place_id long, name string, cc string, lat double, lng double")
    codes = spark.createDataFrame([("AA", "Aland"), ("aa", "Other")], "alpha_2 string, name string")
    assert country_name_lookup(places, codes).select("country").first()[0] == "Aland"
