"""Keeps a warehouse up to date as listing files, corrections and newer country metrics arrive.

Every batch is one transaction over all tables, so readers see the warehouse before
it or after it, and a refused batch changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgewise.operators import geocode
from lodgewise.operators import warehouse as wh
from lodgewise.plans import silver as sv
from lodgewise.plans.project import load_warehouse, require_valid, reset_warehouse
from lodgewise.schemas import BRONZE_SCHEMA, GOLD_SPECS, GOLD_TABLES, SILVER_SCHEMA
from lodgewise.sources.store import new_scratch
from lodgewise.sources.versions import VersionedStore

FILES, BRONZE, SILVER = "loaded_files", "bronze/listings", "silver/master_dataset"


def _written(df: DataFrame, label: str) -> DataFrame:
    path = new_scratch(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _with_file(schema: T.StructType) -> T.StructType:
    return T.StructType([*schema, T.StructField("src_file", T.StringType())])


def _versions(rows: DataFrame) -> DataFrame:
    """``src_file, version``: the same for the same rows, whatever their order."""
    line = F.xxhash64(*sorted(rows.columns)).cast("decimal(38,0)")
    return rows.groupBy("src_file").agg(F.concat_ws(":", F.count("*"), F.sum(line)).alias("version"))


def add_listing_files(store: VersionedStore, rows: DataFrame, lookups: sv.Lookups,
                      proxy_values: DataFrame) -> dict[str, DataFrame]:
    """Brings the warehouse in ``store`` up to date with the listing files in ``rows``; returns gold.

    A file is known by its ``src_file``, and all its rows come in one batch.  New files are added, a
    file with other rows than before replaces its earlier version, and one delivered again
    changes nothing.  Only the rows of these files are geocoded, enriched and loaded, so a batch
    costs what its own files cost.

    The tables then hold what a build from the latest version of each file gives, and in
    ``src_file`` the file of each row; only surrogate keys depend on the order.  Dimension members
    and their keys stay, as do the keys of facts from other files.  A batch that breaks a rule of the
    warehouse raises, and all tables stay as they were.
    """
    gold_store, origin = store.child("gold"), ("src_file",)
    with store.transaction():
        if not store.exists(FILES):
            store.reset(FILES, _versions(rows).schema)
            store.reset(BRONZE, _with_file(BRONZE_SCHEMA))
            store.reset(SILVER, _with_file(SILVER_SCHEMA))
            reset_warehouse(gold_store)
            gold_store.reset("fact_listings", _with_file(GOLD_SPECS["fact_listings"].schema))
        new = _written(_versions(rows).join(store.read(FILES), ["src_file", "version"], "left_anti"), "new-files")
        if new.isEmpty():
            return {spec.name: gold_store.read(spec.name) for spec in GOLD_TABLES}
        files = new.select("src_file")
        if not store.read(FILES).join(files, "src_file", "left_semi").isEmpty():
            for place, table in ((store, FILES), (store, BRONZE), (store, SILVER), (gold_store, "fact_listings")):
                place.remove(table, files)
        store.write(new, FILES, "append")
        landed = rows.join(files, "src_file", "left_semi")
        store.write(sv.bronze_from_rows(landed, list(origin)).select(*BRONZE_SCHEMA.names, *origin), BRONZE, "append")
        bronze = store.read_latest(BRONZE)
        located = _written(sv.located_points(bronze, lookups), "located")
        store.write(sv.silver_master(bronze, located, lookups, proxy_values, origin), SILVER, "append")
        gold = load_warehouse(store.read_latest(SILVER), gold_store, keep=origin)
        # Earlier facts were checked with their own batch, and new keys start above theirs.
        require_valid(gold | {"fact_listings": gold_store.read_latest("fact_listings")})
        return gold


def update_gazetteer(store: VersionedStore, old_places: DataFrame, lookups: sv.Lookups,
                     proxy_values: DataFrame) -> DataFrame:
    """Brings the warehouse in ``store`` from the gazetteer ``old_places`` to the one in ``lookups``.

    Silver and the facts then hold what a build with the new gazetteer gives.  Dimension members
    stay with their keys, and new ones are added.  An update that breaks a rule of the warehouse
    raises, and all tables stay as they were.  Returns the number of listing rows that moved
    between each two places.
    """
    gold_store, origin = store.child("gold"), ("src_file",)
    bronze = store.read(BRONZE)
    before = _written(geocode.geocode_points(bronze, old_places, lookups.codes), "located-before")
    located = _written(sv.located_points(bronze, lookups), "located")
    with store.transaction():
        silver = store.write(sv.silver_master(bronze, located, lookups, proxy_values, origin), SILVER)
        require_valid(load_warehouse(silver, gold_store, "overwrite", keep=origin))
    return geocode.moved_listings(bronze, before, located)


def refresh_countries(store: VersionedStore, latest: DataFrame) -> DataFrame:
    """Brings the metrics of ``dim_country`` in ``store`` up to the ``latest`` values from the pages.

    Returns the table with ``changed_metrics``, the number of metrics that changed.  Countries and
    their keys stay.  A value that its column can't hold raises and changes nothing.
    """
    updated = _written(wh.refreshed_countries(store.read("dim_country"), latest), "countries")
    store.write(updated.drop("changed_metrics"), "dim_country")
    return updated.withColumn("changed_metrics", F.col("changed_metrics").cast("int"))
