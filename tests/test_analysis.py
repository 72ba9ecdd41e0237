import datetime as dt
import math

import numpy as np
import pytest

from lodgewise.operators.correlation import correlation_matrix
from lodgewise.operators.geocode import nearest_place, with_signed_zeros
from lodgewise.operators.page_metrics import metric_drift
from lodgewise.operators.profiling import countries_by_gdp
from lodgewise.plans.jobs import happiness_correlations


def test_each_pair_is_correlated_over_its_own_rows(spark):
    rng = np.random.default_rng(5)
    n = 500
    a = rng.normal(1e6, 1, n)
    columns = {"a": a, "b": a + rng.normal(0, 1, n), "flag": rng.random(n) < 0.5, "same": np.full(n, 0.1),
               "rare": rng.normal(size=n), "never": np.full(n, np.nan)}
    gaps = {"a": 0.1, "b": 0.3, "flag": 0.2, "same": 0.1, "rare": 0.995, "never": 1}
    rows = [tuple(None if rng.random() < gaps[c] else float("nan") if rng.random() < 0.05 and c != "flag" else
                  columns[c][i].item() for c in columns) for i in range(n)]
    df = spark.createDataFrame(rows, "a double, b double, flag boolean, same double, rare double, never double").repartition(7)
    found = {(r.feature_a, r.feature_b): (r["rows"], r.correlation) for r in correlation_matrix(df, list(columns)).collect()}
    names, wanted = list(columns), {}
    for i, one in enumerate(names):
        for j in range(i + 1, len(names)):
            pairs = [(r[i], r[j]) for r in rows if None not in (r[i], r[j]) and not any(map(math.isnan, (r[i], r[j])))]
            x, y = np.array(pairs, dtype=float).T if pairs else ([], [])
            varies = len(pairs) > 1 and len(set(x)) > 1 and len(set(y)) > 1
            wanted[one, names[j]] = (len(pairs), np.corrcoef(x, y)[0, 1] if varies else None)
    assert found.keys() == wanted.keys()
    for pair, (count, value) in wanted.items():
        assert found[pair][0] == count
        assert found[pair][1] == (None if value is None else pytest.approx(value, abs=5.1e-4))
    empty = correlation_matrix(df.limit(0), ["a", "b"]).collect()
    assert [(r["rows"], r.correlation) for r in empty] == [(0, None)]


def test_drift_follows_fetch_times(spark):
    def day(d):
        return dt.datetime(2024, 1, d)

    # Page 1 arrives last but was fetched first; pages 3 and 4 were fetched at the same time.
    rows = [(2, day(5), "peru", "rent", 10.0), (3, day(7), "peru", "rent", 4.0), (4, day(7), "peru", "rent", 5.0),
            (1, day(1), "peru", "rent", 8.0), (9, day(1), "chile", "rent", 0.0), (10, day(2), "chile", "rent", 3.0),
            (9, day(1), "chile", "score", 6.0)]
    history = spark.createDataFrame(rows, "page_id long, fetched_at timestamp, country_key string, metric string, value double")
    found = sorted(map(tuple, metric_drift(history).collect()))
    assert found == [
        ("chile", "rent", 2, day(1), 0.0, day(2), 3.0, 3.0, None, 0.0, 3.0, 3.0),
        ("chile", "score", 1, day(1), 6.0, day(1), 6.0, 0.0, 0.0, 6.0, 6.0, None),
        ("peru", "rent", 4, day(1), 8.0, day(7), 5.0, -3.0, -0.375, 4.0, 10.0, 6.0)]


def test_country_metrics_count_each_country_once(spark):
    rows = [("a", 1.0, 5.0, 2.0), ("a", 3.0, 5.0, None), ("b", 4.0, 6.0, 2.0), ("c", 9.0, 9.0, 1.0),
            ("d", None, 1.0, None), (None, 0.0, 0.0, 9.0)]
    metrics = spark.createDataFrame(
        [(c, rent, rent, 7.0, None, score, gdp) for c, rent, score, gdp in rows],
        "country string, cost_of_living_index double, rent_index double, groceries_index double, "
        "restaurant_price_index double, happiness_score double, gdp_per_capita double")
    assert [tuple(r) for r in countries_by_gdp(metrics).collect()] == [("a", 2.0, 1), ("b", 2.0, 1), ("c", 1.0, 3), ("d", None, None)]
    rent = round(float(np.corrcoef([2, 4, 9], [5, 6, 9])[0, 1]), 3)
    gdp = round(float(np.corrcoef([2, 2, 1], [5, 6, 9])[0, 1]), 3)
    assert {tuple(r) for r in happiness_correlations(metrics).collect()} == {
        ("cost_of_living_index", 3, rent), ("rent_index", 3, rent), ("groceries_index", 4, None),
        ("restaurant_price_index", 0, None), ("gdp_per_capita", 3, gdp)}


def test_both_zeros_have_their_own_row(spark):
    points = spark.createDataFrame([(0.0, 5.0), (-0.0, 5.0), (-0.0, -0.0), (-0.0, 5.0), (1.0, 2.0), (None, 0.0)], "lat double, lng double")
    places = spark.createDataFrame([(1, "x", "XX", 0.0, 4.0)], "place_id long, name string, cc string, lat double, lng double")
    found = with_signed_zeros(nearest_place(points, places), points).collect()
    assert sorted(str((r.lat, r.lng, r.place_id)) for r in found) == sorted(
        ["(0.0, 5.0, 1)", "(-0.0, 5.0, 1)", "(-0.0, -0.0, 1)", "(1.0, 2.0, 1)"])
