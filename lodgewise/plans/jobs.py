"""Runnable jobs: each takes a Spark session and a landing folder and returns a DataFrame.

A job reads the raw tables of the folder (or the stages a ``ListingProject``
built from them), does its work on Spark and returns the result lazily
where it can.  Jobs that write tables (bronze, silver, gold, quarantine,
exports) return what they wrote, read back from storage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.operators import enrichment, geocode, page_metrics, profiling, reports
from lodgewise.operators import warehouse as wh
from lodgewise.operators import listing_files_compared as compared
from lodgewise.operators.best_value import best_value_listings as best_value
from lodgewise.operators.comparable_prices import nearest_comparable_prices as comparable_prices
from lodgewise.operators.correlation import correlation_matrix
from lodgewise.plans import refresh
from lodgewise.plans import silver as sv
from lodgewise.plans.project import ListingProject, Store, load_dimensions, load_warehouse, reset_warehouse
from lodgewise.schemas import BRONZE_SCHEMA, GOLD_TABLES, METRICS, SILVER_COLUMNS
from lodgewise.sources import inputs
from lodgewise.sources.listing_files import read_listing_csvs, read_master_csv, write_listing_csv
from lodgewise.sources.store import new_scratch
from lodgewise.sources.versions import VersionedStore


def _project(spark: SparkSession, folder: str) -> ListingProject:
    return ListingProject(spark, folder)


# ---- ingest and geocoding ---------------------------------------------------------------

def ingest_listing_files(spark: SparkSession, folder: str) -> DataFrame:
    """Stack every listing file by column name with its day type; write bronze."""
    return _project(spark, folder).build_bronze()


def ingest_listing_csvs(spark: SparkSession, landing: str, bronze_path: str) -> DataFrame:
    """Read the listing CSV files under ``landing`` by their own headers; write bronze to ``bronze_path``."""
    bronze = sv.bronze_from_rows(read_listing_csvs(spark, landing)).select(*BRONZE_SCHEMA.names)
    bronze.write.mode("overwrite").parquet(bronze_path)
    return spark.read.schema(BRONZE_SCHEMA).parquet(bronze_path)


def ingest_metric_csvs(spark: SparkSession, cost_file: str, wellbeing_file: str, metrics_path: str) -> DataFrame:
    """Read the two country metric files; write one table with the countries found in both to ``metrics_path``."""
    merged = enrichment.merge_country_metrics(
        inputs.read_metric_csv(spark, cost_file, inputs.COST_FILE_HEADERS),
        inputs.read_metric_csv(spark, wellbeing_file, inputs.WELLBEING_FILE_HEADERS))
    merged.write.mode("overwrite").parquet(metrics_path)
    return spark.read.schema(merged.schema).parquet(metrics_path)


def nearest_place(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest gazetteer place of every distinct listing coordinate pair."""
    rows = inputs.listing_rows(spark, folder)
    return geocode.with_signed_zeros(geocode.nearest_place(rows, inputs.places(spark, folder)), rows)


def country_name_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """Country name of every gazetteer place; fails on an unknown code."""
    return geocode.country_name_lookup(inputs.places(spark, folder), inputs.country_codes(spark, folder))


def geocode_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Every listing row with the city and country of its nearest place."""
    p = _project(spark, folder)
    located = p.build_located()
    rows = sv.bronze_from_rows(p.listing_rows(), ["src_file", "row_index"])
    return sv.geocode_rows(rows, located).select("src_file", "row_index", "lat", "lng", "city", "country")


def geocode_distance_by_place(spark: SparkSession, folder: str) -> DataFrame:
    p = _project(spark, folder)
    return profiling.geocode_distance_by_place(p.geocoded(), p.located())


def country_value_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.country_value_counts(_project(spark, folder).geocoded())


def top_cities(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.top_cities(_project(spark, folder).geocoded())


def approx_distinct_coordinates_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.approx_distinct_coordinates_by_city(_project(spark, folder).geocoded())


def approx_top_places(spark: SparkSession, folder: str) -> DataFrame:
    p = _project(spark, folder)
    return profiling.top_places(p.geocoded(), p.located(), share=0.01)


# ---- country metrics ----------------------------------------------------------------------

def merge_country_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.merge_country_metrics(inputs.cost_of_living(spark, folder), inputs.happiness(spark, folder))


def mean_happiness_gdp(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.global_means(merge_country_metrics(spark, folder))


def ranked_country_means(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.ranked_country_means(merge_country_metrics(spark, folder))


def countries_ranked_by_gdp(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.countries_by_gdp(merge_country_metrics(spark, folder))


def happiness_vs_cost_of_living(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of the wellbeing score with each other metric, every country counted once."""
    return happiness_correlations(merge_country_metrics(spark, folder))


def happiness_correlations(metrics: DataFrame) -> DataFrame:
    others = [m for m in METRICS if m != "happiness_score"]
    once = metrics.where(F.col("country").isNotNull()).groupBy("country").agg(*(F.avg(m).alias(m) for m in METRICS))
    return correlation_matrix(once, ["happiness_score", *others]).where("feature_a = 'happiness_score'").select(
        F.col("feature_b").alias("metric"), F.col("rows").alias("countries"), "correlation")


def enrich_listings(spark: SparkSession, folder: str) -> DataFrame:
    p = _project(spark, folder)
    return p.enriched(["src_file", "row_index"]).select(
        "src_file", "row_index", "city", "country", *METRICS
    )


def unmatched_countries(spark: SparkSession, folder: str) -> DataFrame:
    return enrichment.unmatched_countries(_project(spark, folder).enriched())


def target_rows_present(spark: SparkSession, folder: str) -> DataFrame:
    p = _project(spark, folder)
    return enrichment.target_rows_present(p.lookups().proxy_map, p.enriched())


def lookup_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.lookup_key_duplicates({
        "cost_of_living": (inputs.cost_of_living(spark, folder), "country"),
        "happiness": (inputs.happiness(spark, folder), "country"),
        "country_codes": (inputs.country_codes(spark, folder), "alpha_2"),
        "places": (inputs.read_input(spark, folder, "places"), "place_id"),
        "proxy_map": (inputs.proxy_map(spark, folder), "target"),
    })


# ---- pages -------------------------------------------------------------------------------------

def html_table_rows(spark: SparkSession, folder: str) -> DataFrame:
    from lodgewise.operators.html_tables import html_table_rows as rows_of

    return rows_of(inputs.page_snapshots(spark, folder))


def extract_cell_numbers(spark: SparkSession, folder: str) -> DataFrame:
    return page_metrics.extract_cell_numbers(html_table_rows(spark, folder))


def extract_cost_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return page_metrics.extract_cost_metrics(html_table_rows(spark, folder))


def extract_wellbeing_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return page_metrics.extract_wellbeing_metrics(html_table_rows(spark, folder))


def proxy_metric_values(spark: SparkSession, folder: str) -> DataFrame:
    p = _project(spark, folder)
    p.build_page_rows()
    return p.proxy_values()


def proxy_backfill(spark: SparkSession, folder: str) -> DataFrame:
    p = _project(spark, folder)
    filled = enrichment.proxy_backfill(p.enriched(["src_file", "row_index"]), p.proxy_values())
    return filled.select("src_file", "row_index", "city", "country", *METRICS)


def backfill_audit(spark: SparkSession, folder: str) -> DataFrame:
    p = _project(spark, folder)
    before = p.enriched()
    after = enrichment.proxy_backfill(before, p.proxy_values())
    return enrichment.backfill_audit(p.lookups().proxy_map, before, after)


def country_metric_history(spark: SparkSession, folder: str) -> DataFrame:
    p = _project(spark, folder)
    ex = p.extracts()
    return page_metrics.country_metric_history(p.lookups().pages, ex.cost, ex.wellbeing)


def latest_country_metrics_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every page's metric values into the current-value table, newest first wins."""
    p = _project(spark, folder)
    history = country_metric_history(spark, folder)
    table = p.store.child("metrics")
    return upsert_latest_metrics(table, "country_metrics", history)


def upsert_latest_metrics(store: Store, name: str, incoming: DataFrame) -> DataFrame:
    """Merge ``incoming`` history rows into the keyed table ``name`` and return it.

    Plain Parquet has no MERGE, so each merge writes a new version of the
    table beside the old one and then adds its number to a version table.
    The greatest number listed there is the live version, so a merge stopped
    at any point leaves the one before it in force.
    """
    spark = incoming.sparkSession
    schema = "country_key string, metric string, value double, fetched_at timestamp, page_id bigint"
    version = live_version(store, name)
    current = store.read(f"{name}/v{version}") if version else spark.createDataFrame([], schema)
    merged = page_metrics.merge_latest(current, incoming)
    out = store.write(merged, f"{name}/v{version + 1}")
    store.write(spark.createDataFrame([(version + 1,)], "version int").coalesce(1), f"{name}_version", "append")
    return out


def live_version(store: Store, name: str) -> int:
    """The number of the last finished merge into ``name``; 0 before the first."""
    versions = f"{name}_version"
    return (store.read(versions).agg(F.max("version")).first()[0] or 0) if store.exists(versions) else 0


def city_metric_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How each country's metrics moved over the stored pages."""
    return page_metrics.metric_drift(country_metric_history(spark, folder))


def refresh_country_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Load the country dimension, then bring its metrics up to the newest figures on the pages."""
    store = VersionedStore(spark, new_scratch(spark, "countries"))
    store.write(load_dim_country(spark, folder), "dim_country")
    return refresh.refresh_countries(store, latest_country_metrics_upsert(spark, folder))


def page_extraction_coverage(spark: SparkSession, folder: str) -> DataFrame:
    rows = html_table_rows(spark, folder)
    return page_metrics.page_extraction_coverage(
        inputs.page_snapshots(spark, folder),
        page_metrics.extract_cost_metrics(rows),
        page_metrics.extract_wellbeing_metrics(rows),
    )


# ---- silver ----------------------------------------------------------------------------------

def build_silver_master(spark: SparkSession, folder: str) -> DataFrame:
    """Raw listings, gazetteer, codes, metric files and pages to the written silver master."""
    return _project(spark, folder).build_silver(fresh=True)


def export_master_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Write silver as headered CSV part files and read them back with the silver schema."""
    silver = _project(spark, folder).silver()
    path = new_scratch(spark, "master-csv")
    write_listing_csv(silver, path)
    return read_master_csv(spark, path)


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.null_counts(_project(spark, folder).silver())


def listing_correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Correlation of every two numeric columns of silver, flags included."""
    features = [c for c in SILVER_COLUMNS if c not in ("room_type", "day_type", "city", "country")]
    return correlation_matrix(_project(spark, folder).silver(), features)


def conform_type_violations(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.conform_type_violations(_project(spark, folder).silver())


# ---- profiling of raw listings ------------------------------------------------------------

def profile_listing_schema(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.profile_schema(sv.bronze_from_rows(inputs.listing_rows(spark, folder)))


def describe_listings(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.describe_all(sv.bronze_from_rows(inputs.listing_rows(spark, folder)))


def duplicate_row_count(spark: SparkSession, folder: str) -> DataFrame:
    rows = sv.bronze_from_rows(inputs.listing_rows(spark, folder), ["row_index"])
    return profiling.duplicate_count(rows)


def room_type_values(spark: SparkSession, folder: str) -> DataFrame:
    return inputs.listing_rows(spark, folder).select("room_type").distinct()


def first_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = sv.bronze_from_rows(inputs.listing_rows(spark, folder), ["src_file", "row_index"])
    return profiling.head_rows(rows, ["src_file", "row_index"], 5).select(
        "src_file", "row_index", "realSum", "room_type", "lat", "lng", "day_type")


def last_rows(spark: SparkSession, folder: str) -> DataFrame:
    rows = sv.bronze_from_rows(inputs.listing_rows(spark, folder), ["src_file", "row_index"])
    return profiling.tail_rows(rows, ["src_file", "row_index"], 5).select(
        "src_file", "row_index", "realSum", "room_type", "lat", "lng", "day_type")


def listing_quality_by_file(spark: SparkSession, folder: str) -> DataFrame:
    return profiling.listing_quality_by_file(inputs.listing_rows(spark, folder))


def listing_file_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far the values of each listing file lie from those of all other files."""
    return compared.listing_file_drift(inputs.listing_rows(spark, folder))


def repair_listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the listing rows with exchanged coordinates and variants of room-type labels put right."""
    store = VersionedStore(spark, new_scratch(spark, "repaired"))
    return store.write(compared.repair_listing_rows(inputs.listing_rows(spark, folder)), "repaired_listings")


def best_value_listings(spark: SparkSession, folder: str) -> DataFrame:
    """The listings of each file and room type that no other one beats in every respect."""
    return best_value(inputs.listing_rows(spark, folder))


def nearest_comparable_prices(spark: SparkSession, folder: str) -> DataFrame:
    """What the ten nearest listings of the same room type charge, for every listing."""
    return comparable_prices(sv.bronze_from_rows(inputs.listing_rows(spark, folder)).select(*BRONZE_SCHEMA.names))


# ---- gold loads -------------------------------------------------------------------------------

def _dimension_job(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Load one dimension (and the ones it depends on) from silver into an empty warehouse."""
    p = _project(spark, folder)
    silver = p.silver()
    store = VersionedStore(spark, new_scratch(spark, "dims"))
    reset_warehouse(store)
    if table == "dim_city":
        store.write(wh.load_dim_country(silver, store.read("dim_country")), "dim_country", "append")
        cities = wh.load_dim_city(silver, store.read("dim_country"), store.read("dim_city"))
        store.write(cities, "dim_city", "append")
        return store.read("dim_city").join(
            store.read("dim_country").select("country_key", "country"), "country_key"
        ).select("city_key", "city", "country_key", "country")
    loaders = {
        "dim_country": wh.load_dim_country,
        "dim_room_type": wh.load_dim_room_type,
        "dim_host": wh.load_dim_host,
        "dim_day_type": wh.load_dim_day_type,
    }
    return store.write(loaders[table](silver, store.read(table)), table, "append")


def load_dim_country(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, "dim_country")


def load_dim_city(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, "dim_city")


def load_dim_room_type(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, "dim_room_type")


def load_dim_host(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, "dim_host")


def load_dim_day_type(spark: SparkSession, folder: str) -> DataFrame:
    return _dimension_job(spark, folder, "dim_day_type")


def labelled_fact(gold: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with the labels of their dimensions."""
    return wh.fact_with_labels(gold["fact_listings"], gold).select(
        "listing_key", "city", "country", "room_type", "room_shared", "room_private",
        "host_is_superhost", "is_multi_listing", "is_business_listing", "day_type",
        "price", "person_capacity", "bedrooms", "cleanliness_rating", "guest_satisfaction_overall",
        "dist", "metro_dist", "lat", "lng", "attr_index", "attr_index_norm", "rest_index",
        "rest_index_norm",
    )


def load_fact_listings(spark: SparkSession, folder: str) -> DataFrame:
    """Load dimensions and the fact batch into a fresh warehouse; fact rows with labels."""
    p = _project(spark, folder)
    store = VersionedStore(spark, new_scratch(spark, "gold"))
    gold = p.build_gold(store=store)
    return labelled_fact(gold)


def _table_counts(spark: SparkSession, gold: dict[str, DataFrame]) -> DataFrame:
    parts = [gold[s.name].agg(F.lit(s.name).alias("table_name"), F.count("*").alias("row_count"))
             for s in GOLD_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def load_gold_warehouse(spark: SparkSession, folder: str) -> DataFrame:
    """Reset gold, load five dimensions and the fact from silver, check constraints."""
    p = _project(spark, folder)
    gold = p.build_gold()
    return _table_counts(spark, gold)


def full_warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Bronze, silver, gold and constraint checks in order; the warehouse counts."""
    p = _project(spark, folder)
    p.build_bronze()
    p.build_silver(fresh=True)
    gold = p.build_gold()
    return reports.warehouse_row_counts(gold)


def rerun_gold_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load gold, then run every load again on the same silver without a reset."""
    p = _project(spark, folder)
    silver = p.silver()
    store = VersionedStore(spark, new_scratch(spark, "rerun"))
    p.build_gold(silver=silver, store=store)
    gold = load_warehouse(silver, store)
    return _table_counts(spark, gold)


def rebuild_fact(silver: DataFrame, store: Store) -> DataFrame:
    """Rebuild the fact table in overwrite mode from silver, keeping dimension keys."""
    dims = {s.name: store.read(s.name) for s in GOLD_TABLES if s.name != "fact_listings"}
    batch = wh.load_fact_listings(silver, dims, store.read("fact_listings").limit(0))
    return store.write(batch, "fact_listings", "overwrite")


def incremental_dimension_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load weekday rows, then the rest, so dimensions only gain members.

    Returns every final member with the first batch that contained it and
    its surrogate key.
    """
    p = _project(spark, folder)
    silver = p.silver()
    store = VersionedStore(spark, new_scratch(spark, "incremental"))
    reset_warehouse(store)
    weekday = F.col("day_type") == "weekday"
    batches = [silver.where(weekday), silver.where(~weekday | F.col("day_type").isNull())]
    for number, batch in enumerate(batches, start=1):
        load_dimensions(batch, store)
        store.write(wh.dimension_members(_dims(store)), f"members/batch{number}")
    first = store.read("members/batch1").select("dimension", "member", F.lit(1).alias("b1"))
    final = store.read("members/batch2")
    return final.join(first, ["dimension", "member"], "left").select(
        "dimension", "member",
        F.coalesce(F.col("b1"), F.lit(2)).cast("int").alias("batch"),
        "surrogate_key",
    )


def _dims(store: Store) -> dict[str, DataFrame]:
    return {s.name: store.read(s.name) for s in GOLD_TABLES if s.name != "fact_listings"}


def validate_gold_constraints(spark: SparkSession, folder: str) -> DataFrame:
    return wh.constraint_violations(_project(spark, folder).gold())


def quarantine_unloadable_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Write the silver rows the fact load drops, with the reason, to a quarantine table."""
    p = _project(spark, folder)
    gold = p.gold()
    rows = wh.quarantine_reasons(p.silver(), gold)
    return p.store.write(rows, "quarantine/unloadable_rows")


def reconcile_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Silver row count beside the fact row count after a load."""
    p = _project(spark, folder)
    gold = p.gold()
    counts = p.silver().agg(F.lit("silver").alias("t"), F.count("*").alias("n")).unionByName(
        gold["fact_listings"].agg(F.lit("gold").alias("t"), F.count("*").alias("n")))
    return counts.agg(
        F.sum(F.when(F.col("t") == "silver", F.col("n"))).cast("long").alias("silver_row_count"),
        F.sum(F.when(F.col("t") == "gold", F.col("n"))).cast("long").alias("gold_row_count"),
    )


def listing_star_view(spark: SparkSession, folder: str) -> DataFrame:
    """Write and return the fact table flattened with every label and country metric."""
    p = _project(spark, folder)
    return p.store.write(reports.listing_star_view(p.gold()), "gold_views/listing_star_view")


# ---- reports --------------------------------------------------------------------------------

def _report(fn):
    def job(spark: SparkSession, folder: str) -> DataFrame:
        return fn(_project(spark, folder).gold())

    job.__name__ = fn.__name__
    job.__doc__ = fn.__doc__
    return job


price_by_city_day_type = _report(reports.price_by_city_day_type)
price_by_room_type = _report(reports.price_by_room_type)
superhost_comparison = _report(reports.superhost_comparison)
country_price_vs_metrics = _report(reports.country_price_vs_metrics)
price_per_guest = _report(reports.price_per_guest)
distance_price_correlation = _report(reports.distance_price_correlation)
warehouse_row_counts = _report(reports.warehouse_row_counts)
country_price_metric_correlation = _report(reports.country_price_metric_correlation)
superhost_premium_by_city = _report(reports.superhost_premium_by_city)
day_type_price_gap_by_city = _report(reports.day_type_price_gap_by_city)
price_by_city_room_day = _report(reports.price_by_city_room_day)
room_type_share_by_country = _report(reports.room_type_share_by_country)
price_quantiles_by_city = _report(reports.price_quantiles_by_city)
approx_price_quantiles_by_city = _report(reports.approx_price_quantiles_by_city)
namesake_cities = _report(reports.namesake_cities)
price_outliers_by_city = _report(reports.price_outliers_by_city)

__all__ = [n for n in dir() if not n.startswith("_")] + ["BRONZE_SCHEMA"]
