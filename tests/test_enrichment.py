from lodgewise.operators import enrichment
from lodgewise.schemas import METRICS

METRIC_SCHEMA = "country string, " + ", ".join(f"{m} double" for m in METRICS)


def test_country_in_one_file_loses_all_metrics(spark):
    cost = spark.createDataFrame(
        [("Norvik", 71.4, 33.2, 48.9, 39.6), ("Chile", 40.0, 10.0, 30.0, 20.0), ("Peru", float("nan"), 1.0, 2.0, 3.0)],
        "country string, cost_of_living_index double, rent_index double, groceries_index double, restaurant_price_index double")
    happy = spark.createDataFrame([("Norvik", 7.2, 0.8), ("Peru", 5.0, 0.9), ("Peru", 5.0, 0.9)],
                                  "country string, happiness_score double, economy_gdp_per_capita double")
    merged = enrichment.merge_country_metrics(cost, happy)
    rows = sorted(merged.collect())
    assert [r.country for r in rows] == ["Norvik", "Peru", "Peru"]
    assert rows[1].cost_of_living_index is None
    listings = spark.createDataFrame([("a", "Chile"), ("b", "Norvik"), ("c", None)], "city string, country string")
    enriched = {r.city: r for r in enrichment.enrich_listings(listings, merged).collect()}
    assert all(enriched["a"][m] is None for m in METRICS)
    assert enriched["b"].gdp_per_capita == 0.8
    assert enriched["c"].happiness_score is None


def test_backfill_fills_only_missing_target_cells(spark):
    enriched = spark.createDataFrame(
        [("Norvik", 71.4, 33.2, 48.9, 39.6, 7.2, 0.8),
         ("Norvik Enclave", None, 5.0, None, None, None, None),
         ("Chile", None, None, None, None, None, None)], METRIC_SCHEMA)
    values = spark.createDataFrame(
        [("Norvik Enclave", "Norvik", 52.7, 18.6, 44.1, 30.3, 5.4, 1.1)],
        "target string, proxy string, " + ", ".join(f"{m} double" for m in METRICS))
    once = enrichment.proxy_backfill(enriched, values)
    twice = enrichment.proxy_backfill(once, values)
    got = {r.country: r for r in once.collect()}
    assert got["Norvik Enclave"].rent_index == 5.0
    assert got["Norvik Enclave"].cost_of_living_index == 52.7
    assert got["Norvik"].cost_of_living_index == 71.4
    assert got["Chile"].happiness_score is None
    assert sorted(once.collect()) == sorted(twice.collect())


def test_proxy_map_with_two_proxies_fails(spark):
    pm = spark.createDataFrame([("A", "B"), ("A", "C"), ("D", "E"), ("D", "E")], "target string, proxy string")
    import pytest

    with pytest.raises(Exception, match="two proxies"):
        enrichment.distinct_proxy_map(pm).collect()
