import pytest
from pyspark.sql import functions as F

from lodgewise.operators import reports
from lodgewise.operators import warehouse as wh
from lodgewise.plans.project import load_warehouse, reset_warehouse
from lodgewise.schemas import GOLD_SPECS, GOLD_TABLES, SILVER_SCHEMA
from lodgewise.sources.store import TableStore


def silver_row(**overrides):
    base = {f.name: None for f in SILVER_SCHEMA.fields}
    base.update(dict(
        realSum=100.0, room_type="Private room", room_shared=False, room_private=True,
        person_capacity=2.0, host_is_superhost=True, multi=1, biz=0, cleanliness_rating=9.0,
        guest_satisfaction_overall=90.0, bedrooms=1, dist=1.0, metro_dist=0.5, attr_index=100.0,
        attr_index_norm=10.0, rest_index=200.0, rest_index_norm=20.0, lng=12.5, lat=41.9,
        day_type="weekday", city="Roma", country="Italy", Cost_of_Living_Index=71.4,
        Rent_Index=33.2, Groceries_Index=48.9, Restaurant_Price_Index=39.6,
        happiness_score=7.2, gdp_per_capita=0.8,
    ))
    base.update(overrides)
    return tuple(base[f.name] for f in SILVER_SCHEMA.fields)


def silver(spark, rows):
    return spark.createDataFrame(rows, SILVER_SCHEMA)


def fresh_store(spark, scratch):
    store = TableStore(spark, f"{scratch}/gold")
    reset_warehouse(store)
    return store


def test_load_and_reload_keeps_keys(spark, scratch):
    rows = [silver_row(), silver_row(city="Milano", day_type="weekend", multi=None),
            silver_row(city=None), silver_row(country="Chile", city="Roma", realSum=50.0)]
    s = silver(spark, rows)
    store = fresh_store(spark, scratch)
    gold = load_warehouse(s, store)
    counts = reports.warehouse_row_counts(gold).first().asDict()
    assert counts == {"country_count": 2, "city_count": 3, "room_type_count": 1,
                      "host_profile_count": 2, "day_type_count": 2, "fact_row_count": 3}
    before = sorted(wh.dimension_members(gold).collect())
    gold = load_warehouse(s, store)
    assert sorted(wh.dimension_members(gold).collect()) == before
    fact = gold["fact_listings"]
    assert fact.count() == 6
    assert fact.select("listing_key").distinct().count() == 6
    assert wh.constraint_violations(gold).where("violations > 0").count() == 0


def test_new_members_follow_old_keys(spark, scratch):
    store = fresh_store(spark, scratch)
    load_warehouse(silver(spark, [silver_row()]), store)
    gold = load_warehouse(silver(spark, [silver_row(city="Napoli", country="Peru")]), store)
    keys = {r.country: r.country_key for r in gold["dim_country"].collect()}
    assert keys == {"Italy": 1, "Peru": 2}


def test_two_metric_versions_fail(spark, scratch):
    s = silver(spark, [silver_row(), silver_row(Rent_Index=21.0)])
    with pytest.raises(wh.LoadValidationError, match="two metric versions"):
        load_warehouse(s, fresh_store(spark, scratch))


@pytest.mark.parametrize("override,needle", [
    ({"cleanliness_rating": 100.0}, "cleanliness_rating_overflow"),
    ({"day_type": "weekday-ish!"}, "day_type_too_long"),
    ({"room_shared": None}, "room_shared_null"),
    ({"host_is_superhost": None}, "host_is_superhost_null"),
    ({"realSum": None}, "price_null"),
])
def test_bad_batches_fail_before_writing(spark, scratch, override, needle):
    store = fresh_store(spark, scratch)
    with pytest.raises(wh.LoadValidationError, match=needle):
        load_warehouse(silver(spark, [silver_row(), silver_row(**override)]), store)
    assert store.read("fact_listings").count() == 0


def test_quarantine_reasons(spark, scratch):
    rows = [silver_row(), silver_row(country=None), silver_row(city=None), silver_row(room_type=None)]
    s = silver(spark, rows)
    gold = load_warehouse(s, fresh_store(spark, scratch))
    reasons = sorted(r.reason for r in wh.quarantine_reasons(s, gold).collect())
    assert reasons == ["no_city", "no_country", "no_room_type"]


def test_constraint_counts_on_bad_tables(spark, scratch):
    store = fresh_store(spark, scratch)
    load_warehouse(silver(spark, [silver_row(), silver_row(day_type="weekend")]), store)
    gold = {spec.name: store.read(spec.name) for spec in GOLD_TABLES}
    assert not wh.constraint_violations(gold).where("violations > 0").count()
    fact = gold["fact_listings"]
    key = GOLD_SPECS["fact_listings"].key
    child = GOLD_SPECS["fact_listings"].foreign_keys[0][0]
    orphan = fact.limit(1).withColumn(child, F.lit(999).cast(fact.schema[child].dataType))
    gold["fact_listings"] = fact.unionByName(orphan)
    days = gold["dim_day_type"]
    label = GOLD_SPECS["dim_day_type"].natural_key[0]
    gold["dim_day_type"] = days.unionByName(days.where(f"{label} = 'weekend'")).unionByName(
        days.limit(1).select(*(F.lit(None).cast(f.dataType).alias(f.name) for f in days.schema)))
    bad = {(r.table_name, r.constraint_type, r["columns"]): r.violations
           for r in wh.constraint_violations(gold).where("violations > 0").collect()}
    assert bad["fact_listings", "primary_key", key] == 1
    assert bad["fact_listings", "foreign_key", child] == 1
    assert bad["dim_day_type", "unique", label] == 1
    assert bad["dim_day_type", "not_null", label] == 1
