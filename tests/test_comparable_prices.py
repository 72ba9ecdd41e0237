import math
import random
import statistics

import pytest

from lodgewise.operators import comparable_prices
from lodgewise.operators.comparable_prices import nearest_comparable_prices


def km(a, b):
    (lat, lng), (to_lat, to_lng) = (tuple(map(math.radians, p)) for p in (a, b))
    share = math.sin((to_lat - lat) / 2) ** 2 + math.cos(lat) * math.cos(to_lat) * math.sin((to_lng - lng) / 2) ** 2
    return 2 * 6371 * math.asin(min(1, math.sqrt(share)))


def test_nearest_prices_equal_every_comparison(spark):
    rng = random.Random(4)
    rows = []
    for i in range(420):
        lat, lng = rng.choice([(48.8, 2.3), (48.9, 2.4), (-17.0, 179.99), (-17.0, -179.99), (89.99, 10.0), (0.0, 0.0)])
        if i % 3:
            width = rng.choice([1e-5, 0.01, 5.0])
            lat, lng = min(90.0, lat + rng.random() * width), max(-180.0, lng - rng.random() * width)
        kind = rng.choice(["Private room", "private room ", "Private room", "Shared room" if i % 7 == 0 else "Private room"])
        rows.append((i, "weekday" if i % 5 else "weekend", kind, lat, lng, float(rng.randrange(50, 400))))
    rows += [(900, "weekday", "Castle", 1.0, 1.0, 9.0), (901, "weekday", None, 1.0, 1.0, 9.0), (902, "weekday", "Castle", 91.0, 1.0, 9.0),
             (903, "weekday", "Castle", 1.0, None, 9.0), (904, "weekday", "Castle", 1.0, 1.0, float("nan"))]
    table = spark.createDataFrame(rows + rows[:50], "bedrooms int, day_type string, room_type string, lat double, lng double, realSum double")
    used = [r for r in rows if r[0] <= 900]
    wanted = []
    for i, day, kind, lat, lng, price in used:
        near = sorted((km((lat, lng), r[3:5]), r[5]) for r in used
                      if r[0] != i and (r[1], r[2].strip().lower()) == (day, kind.strip().lower()))[:10]
        wanted.append((day, kind, lat, lng, price, len(near), statistics.median(p for _, p in near) if near else None,
                       near[-1][0] if near else None))
    found = sorted(map(tuple, nearest_comparable_prices(table).collect()), key=str)
    assert len(found) == len(wanted)
    for mine, theirs in zip(found, sorted(wanted, key=str)):
        assert mine[:7] == theirs[:7]
        assert mine[7] == (None if theirs[7] is None else pytest.approx(theirs[7], abs=1e-6))
    assert nearest_comparable_prices(table.limit(0)).count() == 0


def test_listings_are_compared_in_small_tiles(spark, monkeypatch):
    monkeypatch.setattr(comparable_prices, "TILE_ROWS", 40)
    # Tiles of the first range are too large for the crowded street, which takes the second one.
    monkeypatch.setattr(comparable_prices, "LEVELS", ((0, 8), (9, 26)))
    rng = random.Random(7)
    spots = [(50 + rng.gauss(0, 0.3), 5 + rng.gauss(0, 0.3)) for _ in range(400)]
    spots += [(50 + rng.gauss(0, 1e-4), 5 + rng.gauss(0, 1e-4)) for _ in range(200)] + [(50.0, 7.5), (-40.0, 100.0)]
    spots += [(50.01, 5.01)] * 30
    rows = [(i, "weekday", "Private room", *spot, float(100 + i)) for i, spot in enumerate(spots)]
    table = spark.createDataFrame(rows, "bedrooms int, day_type string, room_type string, lat double, lng double, realSum double")

    points = table.withColumns({"label": table.room_type, "id": table.bedrooms})
    tiled = comparable_prices._with_tiles(points).where("lat != 50.01").checkpoint()
    assert tiled.groupBy("tile").count().agg({"count": "max"}).first()[0] <= 40
    assert tiled.count() == 602

    found = {r.realSum: r for r in nearest_comparable_prices(table).collect()}
    assert len(found) == len(rows)
    for i, *_, lat, lng, price in rows:
        near = sorted((km((lat, lng), r[3:5]), r[5]) for r in rows if r[0] != i)[:10]
        assert found[price].median_price == statistics.median(p for _, p in near)
        assert found[price].farthest_km == pytest.approx(near[-1][0], abs=1e-6)
