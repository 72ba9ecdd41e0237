from decimal import Decimal

from pyspark.sql import types as T

from lodgewise.operators import reports
from lodgewise.schemas import GOLD_SPECS


def gold_of(spark, facts, cities=((1, "Roma", 1), (2, "Roma", 2), (3, "Lima", 2))):
    def table(name, rows):
        return spark.createDataFrame(rows, GOLD_SPECS[name].schema)

    fact_rows = []
    for i, f in enumerate(facts):
        row = {c.name: None for c in GOLD_SPECS["fact_listings"].columns}
        row.update(listing_key=i + 1, city_key=1, room_type_key=1, host_key=1, day_type_key=1)
        row.update(f)
        fact_rows.append(tuple(row[c.name] for c in GOLD_SPECS["fact_listings"].columns))
    return {
        "dim_country": table("dim_country", [(1, "Italy", None, None, None, None, None, None),
                                             (2, "Peru", None, None, None, None, None, None)]),
        "dim_city": table("dim_city", list(cities)),
        "dim_room_type": table("dim_room_type", [(1, "Private room", False, True)]),
        "dim_host": table("dim_host", [(1, True, False, False), (2, False, False, False)]),
        "dim_day_type": table("dim_day_type", [(1, "weekday"), (2, "weekend")]),
        "fact_listings": table("fact_listings", fact_rows),
    }


def test_mean_is_rounded_once(spark):
    facts = [{"price": Decimal("0.01")}] * 10000 + [{"price": Decimal("0.00")}] * 10001
    row = reports.price_by_room_type(gold_of(spark, facts)).first()
    assert (row.avg_price, row.listing_count) == (0.0, 20001)


def test_price_per_guest_is_mean_of_ratios(spark):
    facts = [{"price": Decimal(p), "person_capacity": Decimal(c)} for p, c in
             (("100", "2"), ("300", "3"), ("50", "0"))]
    assert reports.price_per_guest(gold_of(spark, facts)).first().avg_price_per_guest == 75.0


def test_distance_correlation_counts_missing_distance_as_zero(spark):
    facts = [{"price": Decimal(p), "dist": (Decimal(d) if d else None)} for d, p in
             (("1", "300"), ("2", "200"), ("3", "100"), (None, "50"))]
    got = reports.distance_price_correlation(gold_of(spark, facts)).collect()
    assert [r.dist_price_correlation for r in got] == [0.058]


def test_distance_correlation_null_for_constant_or_single(spark):
    facts = [{"price": Decimal("10"), "dist": Decimal("1")}, {"price": Decimal("20"), "dist": Decimal("1")},
             {"price": Decimal("5"), "dist": Decimal("2"), "city_key": 3}]
    got = reports.distance_price_correlation(gold_of(spark, facts)).collect()
    assert sorted((r.city, r.dist_price_correlation) for r in got) == [("Lima", None), ("Roma", None)]


def test_namesakes_merge_by_name_but_not_by_key(spark):
    facts = [{"price": Decimal("10"), "city_key": 1}, {"price": Decimal("30"), "city_key": 2}]
    gold = gold_of(spark, facts)
    by_name = reports.price_by_city_day_type(gold).collect()
    assert [(r.city, r.avg_price, r.listing_count) for r in by_name] == [("Roma", 20.0, 2)]
    assert reports.namesake_cities(gold).first().countries == ["Italy", "Peru"]


def test_quantiles_interpolate(spark):
    facts = [{"price": Decimal(p)} for p in ("1", "2", "3", "4")]
    row = reports.price_quantiles_by_city(gold_of(spark, facts)).first()
    assert (row.p25, row.p50, row.p75, row.listings) == (1.75, 2.5, 3.25, 4)


def test_price_outliers_use_a_robust_band(spark):
    facts = [{"price": Decimal(p)} for p in ("10", "11", "12", "13", "100")]
    facts.append({"price": Decimal("50"), "city_key": 3})
    rows = {r.city: r for r in reports.price_outliers_by_city(gold_of(spark, facts)).collect()}
    roma = rows["Roma"]
    assert (roma.listings, roma.median_price, roma.mad, roma.low_outliers, roma.high_outliers) == (5, 12.0, 1.0, 0, 1)
    lima = rows["Lima"]
    assert (lima.listings, lima.mad, lima.low_outliers, lima.high_outliers) == (1, 0.0, 0, 0)
