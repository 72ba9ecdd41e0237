"""Each job with a DuckDB statement of its result must return the same rows.

The statements live beside the jobs in ``lodgewise.plans.reference_sql``
and read the raw tables directly (nearest place by brute force), so they
are an independent check of the grid join, the loads and the rounding.
"""

from __future__ import annotations

import math
from collections import Counter
from decimal import Decimal
from pathlib import Path

import duckdb
import pytest

from lodgewise.plans import jobs
from lodgewise.plans import reference_sql as sql

PAIRS = {
    "ingest_listing_files": sql.BRONZE_LISTINGS_SQL,
    "nearest_place": sql.NEAREST_PLACE_SQL,
    "country_name_lookup": sql.COUNTRY_NAME_LOOKUP_SQL,
    "geocode_listings": sql.GEOCODED_LISTINGS_SQL,
    "merge_country_metrics": sql.COUNTRY_METRICS_SQL,
    "enrich_listings": sql.ENRICHED_LISTINGS_SQL,
    "unmatched_countries": sql.UNMATCHED_COUNTRIES_SQL,
    "target_rows_present": sql.TARGET_ROWS_PRESENT_SQL,
    "country_value_counts": sql.COUNTRY_ROW_COUNTS_SQL,
    "top_cities": sql.TOP_CITIES_SQL,
    "geocode_distance_by_place": sql.PLACE_DISTANCE_SQL,
    "mean_happiness_gdp": sql.MEAN_HAPPINESS_GDP_SQL,
    "ranked_country_means": sql.RANKED_COUNTRY_MEANS_SQL,
    "duplicate_row_count": sql.DUPLICATE_ROWS_SQL,
    "room_type_values": sql.ROOM_TYPE_VALUES_SQL,
    "first_rows": sql.FIRST_ROWS_SQL,
    "last_rows": sql.LAST_ROWS_SQL,
    "listing_quality_by_file": sql.FILE_QUALITY_SQL,
    "profile_listing_schema": sql.LISTING_SCHEMA_PROFILE_SQL,
    "lookup_key_duplicates": sql.LOOKUP_KEY_DUPLICATES_SQL,
    "price_by_city_day_type": sql.PRICE_BY_CITY_DAY_TYPE_SQL,
    "price_by_room_type": sql.PRICE_BY_ROOM_TYPE_SQL,
    "superhost_comparison": sql.SUPERHOST_COMPARISON_SQL,
    "room_type_share_by_country": sql.ROOM_TYPE_SHARE_BY_COUNTRY_SQL,
    "price_by_city_room_day": sql.PRICE_BY_CITY_ROOM_DAY_SQL,
    "day_type_price_gap_by_city": sql.DAY_TYPE_PRICE_GAP_BY_CITY_SQL,
    "superhost_premium_by_city": sql.SUPERHOST_PREMIUM_BY_CITY_SQL,
    "price_per_guest": sql.PRICE_PER_GUEST_SQL,
    "distance_price_correlation": sql.DISTANCE_PRICE_CORRELATION_SQL,
    "namesake_cities": sql.NAMESAKE_CITIES_SQL,
    "warehouse_row_counts": sql.WAREHOUSE_ROW_COUNTS_SQL,
    "reconcile_row_counts": sql.RECONCILE_ROW_COUNTS_SQL,
    "price_quantiles_by_city": sql.PRICE_QUANTILES_BY_CITY_SQL,
    "quarantine_unloadable_rows": sql.QUARANTINE_SQL,
    "describe_listings": sql.DESCRIBE_LISTINGS_SQL,
    "listing_file_drift": sql.LISTING_FILE_DRIFT_SQL,
    "best_value_listings": sql.BEST_VALUE_LISTINGS_SQL,
    "repair_listing_rows": sql.REPAIRED_LISTINGS_SQL,
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return round(float(v), 6)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.001"


@pytest.fixture(scope="module")
def duck(folder):
    con = duckdb.connect()
    con.execute("SET enable_progress_bar = false")
    for p in Path(folder).glob("*.parquet"):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    return con


@pytest.mark.parametrize("name", sorted(PAIRS))
def test_job_equals_reference_sql(spark, folder, duck, name):
    got = getattr(jobs, name)(spark, folder).collect()
    want = duck.execute(PAIRS[name]).fetchall()
    mine = Counter(tuple(_norm(x) for x in r) for r in got)
    theirs = Counter(tuple(_norm(x) for x in r) for r in want)
    assert mine == theirs, (list((mine - theirs).items())[:3], list((theirs - mine).items())[:3])
