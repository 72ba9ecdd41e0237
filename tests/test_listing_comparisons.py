"""Comparisons between listing files, offers and countries against versions that try every pair."""

import math
import random
import statistics

import numpy as np
import pytest

from lodgewise.operators.best_value import MEASURES, best_value_listings
from lodgewise.operators.listing_files_compared import DRIFT_FEATURES, listing_file_drift, repair_listing_rows
from lodgewise.operators.profiling import listing_quality_by_file
from lodgewise.schemas import LISTING_FIELDS
from lodgewise.sources.store import TableStore
from lodgewise.streaming.listing_stream import quality_stream, read_quality

SCHEMA = "src_file string, row_index long, " + ", ".join(f"{n} {t.simpleString()}" for n, t in LISTING_FIELDS)
NAN = float("nan")


def listings(spark, rows):
    return spark.createDataFrame([(file, i, *(row.get(n) for n, _ in LISTING_FIELDS)) for file, i, row in rows], SCHEMA)


def test_drift_equals_every_comparison(spark):
    rng = random.Random(3)
    rows = []
    for i in range(600):
        file = rng.choice(["a", "a", "a", "b", "c", "d"])
        price = rng.choice([None, NAN, -0.0, *(float(rng.randrange(12)) for _ in range(9))])
        rows.append((file, i, {
            "realSum": price if file != "d" else None, "bedrooms": rng.choice([None, 0, 1, 2]),
            "dist": rng.gauss(5 if file == "b" else 0, 1), "metro_dist": 1.0 if file == "a" else None}))
    found = {(r.src_file, r.feature): r for r in listing_file_drift(listings(spark, rows).repartition(5)).collect()}
    assert len(found) == 4 * len(DRIFT_FEATURES)
    for (file, feature), r in found.items():
        held = [(f, row.get(feature)) for f, _, row in rows if row.get(feature) is not None and not math.isnan(row[feature])]
        mine, others = [v for f, v in held if f == file], [v for f, v in held if f != file]
        assert (r.file_values, r.other_values) == (len(mine), len(others))
        assert r.file_median == (pytest.approx(statistics.median(mine)) if mine else None)
        assert r.other_median == (pytest.approx(statistics.median(others)) if others else None)
        gap = max(abs(np.mean(np.array(mine) <= v) - np.mean(np.array(others) <= v)) for _, v in held) if mine and others else None
        assert r.gap == (None if gap is None else pytest.approx(gap)), (file, feature)
    assert listing_file_drift(listings(spark, rows[:1]).limit(0)).count() == 0


@pytest.mark.parametrize("block_rows", [5, 20_000])
def test_best_values_equal_every_comparison(spark, block_rows):
    rng = random.Random(7)
    rows = [(rng.choice("ab"), i, {
        "room_type": rng.choice(["Private room", " private ROOM ", "Shared room", None]),
        "realSum": rng.choice([None, NAN, *map(float, range(20, 40))]), "dist": float(rng.randrange(12)),
        "guest_satisfaction_overall": float(rng.randrange(12)), "person_capacity": float(rng.randrange(2, 5)), "lat": NAN,
    }) for i in range(300)]
    rows += rows[:40]

    def group(file, row):
        return file, row["room_type"].strip().lower()

    def beats(x, y):
        signed = [(x[c], y[c]) if c in ("realSum", "dist") else (-x[c], -y[c]) for c in MEASURES]
        return all(a <= b for a, b in signed) and any(a < b for a, b in signed)

    offers = [r for r in rows if r[2]["room_type"] and r[2]["realSum"] is not None and not math.isnan(r[2]["realSum"])]
    wanted = sorted(i for file, i, row in offers
                    if not any(group(file, row) == group(f, other) and beats(other, row) for f, _, other in offers))
    table = listings(spark, rows)
    assert sorted(r.row_index for r in best_value_listings(table, block_rows).collect()) == wanted
    assert best_value_listings(table.limit(0)).count() == 0


def test_exchanged_coordinates_and_spellings_are_repaired(spark):
    places = [(48.0, 2.0), (48.1, 2.1), (2.2, 48.2), (47.9, 1.9), (None, 2.0), (48.0, NAN), (float("inf"), 2.0)]
    labels = ["Private room", "private room ", "Private room", None, "PRIVATE ROOM", "Shared room", "shared room"]
    rows = [("paris", i, {"lat": lat, "lng": lng, "room_type": label, "realSum": NAN})
            for i, ((lat, lng), label) in enumerate(zip(places, labels))]
    rows.append(("nowhere", 9, {"room_type": ""}))
    found = {r.row_index: r for r in repair_listing_rows(listings(spark, rows)).collect()}
    assert [i for i, r in found.items() if r.coordinates_swapped] == [2]
    assert (found[2].lat, found[2].lng, found[5].lat, found[5].lng) == (48.2, 2.2, 48.0, None)
    assert [found[i].room_type for i in range(7)] == ["Private room"] * 3 + [None, "Private room", "Shared room", "Shared room"]
    assert sorted(i for i, r in found.items() if r.label_changed) == [1, 4, 6]
    assert found[9].room_type == "" and found[9].realSum is None and len(found) == 8


def test_a_file_that_lands_in_parts_has_one_audit(spark, scratch):
    store, landing = TableStore(spark, f"{scratch}/out"), f"{scratch}/landing"
    rows = listings(spark, [("x_weekdays.csv", i % 3, {"realSum": float(i % 3), "person_capacity": 0.0}) for i in range(6)]
                    + [("y_weekends.csv", 0, {"lat": NAN})])
    for part in (rows.limit(4), rows.exceptAll(rows.limit(4)), None):
        if part:
            part.coalesce(1).write.mode("append").parquet(landing)
        quality_stream(spark, landing, store, f"{scratch}/checkpoint")
    found = sorted(map(str, read_quality(store).collect()))
    assert found == sorted(map(str, listing_quality_by_file(rows).collect())) and len(found) == 2


def test_values_are_ranked_across_ranges_in_the_file_and_among_all(spark):
    from lodgewise.operators.listing_files_compared import _ranked

    counts = [("dist", "a", 1.0, 2, 0), ("dist", "b", 1.0, 1, 0), ("dist", "a", 2.0, 1, 0), ("dist", "b", 5.0, 4, 1), ("dist", "a", 5.0, 1, 1)]
    ranked = _ranked(spark.createDataFrame(counts, "feature string, src_file string, v double, n long, part int"))
    assert sorted(tuple(r) for r in ranked.select("src_file", "v", "before", "upto", "all_before", "all_upto").collect()) == [
        ("a", 1.0, 0, 2, 0, 3), ("a", 2.0, 2, 3, 3, 4), ("a", 5.0, 3, 4, 4, 9), ("b", 1.0, 0, 1, 0, 3), ("b", 5.0, 1, 5, 4, 9)]
