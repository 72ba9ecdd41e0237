"""One landing folder's warehouse: staged tables, silver and gold, built on demand.

A ``ListingProject`` ties an input folder (the raw tables) to a workspace
folder in shared storage.  Stages are written tables, published in versions.  A
finished stage carries the fingerprint of the input files it was built from, so a
later job reuses it only while those files are the same.
"""

from __future__ import annotations

import hashlib
import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.operators import warehouse as wh
from lodgewise.plans import silver as sv
from lodgewise.schemas import BRONZE_SCHEMA, DIM_COUNTRY, DIMENSIONS, GOLD_SPECS, GOLD_TABLES
from lodgewise.sources import inputs
from lodgewise.sources.store import TableStore, new_scratch, shared_root
from lodgewise.sources.versions import VersionedStore

Store = TableStore | VersionedStore

_LOCKS: dict[str, threading.RLock] = {}
_LOCKS_GUARD = threading.Lock()

INPUT_TABLES = ("listing_rows", "places", "country_codes", "cost_of_living", "happiness", "proxy_map", "page_snapshots")


def _lock(key: str) -> threading.RLock:
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(key, threading.RLock())


class ListingProject:
    def __init__(self, spark: SparkSession, folder: str, workspace: str | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        if workspace is None:
            digest = hashlib.sha1(self.folder.encode()).hexdigest()[:16]
            workspace = f"{shared_root(spark)}/warehouse/{digest}"
        self.store = VersionedStore(spark, workspace)
        self.gold_store = self.store.child("gold")
        self.lock = _lock(self.store.root)
        self.inputs_mark = self._fingerprint()

    # ---- inputs ------------------------------------------------------------------
    def listing_rows(self) -> DataFrame:
        return inputs.listing_rows(self.spark, self.folder)

    def lookups(self) -> sv.Lookups:
        s, f = self.spark, self.folder
        return sv.Lookups(
            places=inputs.places(s, f), codes=inputs.country_codes(s, f),
            cost=inputs.cost_of_living(s, f), happiness=inputs.happiness(s, f),
            proxy_map=inputs.proxy_map(s, f), pages=inputs.page_snapshots(s, f),
        )

    # ---- stage markers -------------------------------------------------------------
    def _fingerprint(self) -> str:
        """Changes when any input file is added, removed or replaced; no content is read."""
        files = self.spark.read.format("binaryFile").load([f"{self.folder}/{t}.parquet" for t in INPUT_TABLES])
        one = F.xxhash64("path", "modificationTime", "length").cast("decimal(38,0)")
        return str(tuple(files.agg(F.count("*"), F.sum(one)).first()))

    def _done(self, stage: str) -> bool:
        return self.store.noted(stage) == self.inputs_mark

    def _build(self, stage: str, table: str, rows: DataFrame) -> DataFrame:
        """Publishes a stage's table together with the mark of the inputs it was made from."""
        with self.store.transaction():
            out = self.store.write(rows, table)
            self.store.note(stage, self.inputs_mark)
            return out

    # ---- stages --------------------------------------------------------------------
    def build_bronze(self) -> DataFrame:
        """Stack the listing files by column name, tag day types, write bronze."""
        with self.lock:
            bronze = sv.bronze_from_rows(self.listing_rows())
            return self._build("bronze", "bronze/listings", bronze.select(*BRONZE_SCHEMA.names))

    def build_located(self) -> DataFrame:
        """The places around the listings, with their countries."""
        with self.lock:
            rows = sv.bronze_from_rows(self.listing_rows())
            return self._build("located", "stage/located", sv.located_points(rows, self.lookups()))

    def located(self) -> DataFrame:
        with self.lock:
            if not self._done("located"):
                return self.build_located()
            return self.store.read("stage/located")

    def build_page_rows(self) -> DataFrame:
        from lodgewise.operators.html_tables import html_table_rows

        with self.lock:
            return self._build("page_rows", "stage/page_rows", html_table_rows(self.lookups().pages))

    def page_rows(self) -> DataFrame:
        with self.lock:
            if not self._done("page_rows"):
                return self.build_page_rows()
            return self.store.read("stage/page_rows")

    def extracts(self) -> sv.PageExtracts:
        from lodgewise.operators import page_metrics

        rows = self.page_rows()
        return sv.PageExtracts(rows, page_metrics.extract_cost_metrics(rows),
                               page_metrics.extract_wellbeing_metrics(rows))

    def geocoded(self, keep: list[str] | None = None) -> DataFrame:
        """Listing rows (with ``keep`` columns) with city and country."""
        rows = sv.bronze_from_rows(self.listing_rows(), keep)
        return sv.geocode_rows(rows, self.located())

    def enriched(self, keep: list[str] | None = None) -> DataFrame:
        return sv.enriched_rows(self.geocoded(keep), self.lookups())

    def proxy_values(self) -> DataFrame:
        return sv.proxy_values(self.lookups(), self.extracts())

    def build_silver(self, fresh: bool = True) -> DataFrame:
        """Write the silver master from raw rows, lookups and pages.

        ``fresh`` recomputes the geocoding and page stages too.
        """
        with self.lock:
            lookups = self.lookups()
            sv.validate_lookups(lookups)
            located = self.build_located() if fresh else self.located()
            if fresh:
                self.build_page_rows()
            bronze = sv.bronze_from_rows(self.listing_rows())
            silver = sv.silver_master(bronze, located, lookups, self.proxy_values())
            return self._build("silver", "silver/master_dataset", silver)

    def silver(self) -> DataFrame:
        with self.lock:
            if not self._done("silver"):
                return self.build_silver(fresh=False)
            return self.store.read("silver/master_dataset")

    # ---- gold ----------------------------------------------------------------------
    def gold_tables(self, store: Store | None = None) -> dict[str, DataFrame]:
        store = store or self.gold_store
        return {spec.name: store.read(spec.name) for spec in GOLD_TABLES}

    def build_gold(self, silver: DataFrame | None = None, store: Store | None = None) -> dict[str, DataFrame]:
        """Load six new gold tables from silver and check all constraints.

        The tables are published together.  A batch or table that breaks a constraint
        fails the build, and the tables before it stay in force.
        """
        with self.lock:
            silver = silver if silver is not None else self.silver()
            if store is not None:
                reset_warehouse(store)
                return load_warehouse(silver, store)
            with self.store.transaction():
                reset_warehouse(self.gold_store)
                gold = load_warehouse(silver, self.gold_store)
                require_valid(gold)
                self.store.note("gold", self.inputs_mark)
            return gold

    def gold(self) -> dict[str, DataFrame]:
        with self.lock:
            if not self._done("gold"):
                return self.build_gold()
            return self.gold_tables()


def require_valid(gold: dict[str, DataFrame]) -> None:
    bad = wh.constraint_violations(gold).where("violations > 0").collect()
    if bad:
        raise wh.LoadValidationError(f"gold constraints violated: {[r.asDict() for r in bad]}")


def reset_warehouse(store: Store) -> None:
    """Replace all six gold tables with empty tables of their declared schemas."""
    for spec in GOLD_TABLES:
        store.reset(spec.name, spec.schema)


def load_dimensions(silver: DataFrame, store: Store) -> dict[str, DataFrame]:
    """Append the new members of all five dimensions, country before city; silver is read once."""
    path = new_scratch(silver.sparkSession, "dimension-values")
    wh.dimension_values(silver).write.parquet(path)
    values = silver.sparkSession.read.parquet(path)
    store.write(wh.load_dim_country(values, store.read("dim_country")), "dim_country", "append")
    store.write(wh.load_dim_city(values, store.read("dim_country"), store.read("dim_city")), "dim_city", "append")
    store.write(wh.load_dim_room_type(values, store.read("dim_room_type")), "dim_room_type", "append")
    store.write(wh.load_dim_host(values, store.read("dim_host")), "dim_host", "append")
    store.write(wh.load_dim_day_type(values, store.read("dim_day_type")), "dim_day_type", "append")
    return {spec.name: store.read(spec.name) for spec in DIMENSIONS}


def load_warehouse(silver: DataFrame, store: Store, fact_mode: str = "append",
                   keep: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    """Insert new dimension members, then append (or overwrite) the fact batch.

    Silver is read twice: for the dimensions and for the fact.  The fact also gets the silver
    columns in ``keep``.
    """
    dims = load_dimensions(silver, store)
    existing = store.read("fact_listings")
    if fact_mode == "overwrite":
        existing = existing.limit(0)
    batch, check = wh.counted_fact_listings(silver, dims, existing, keep)
    store.write(batch, "fact_listings", fact_mode, accept=check)
    return {spec.name: store.read(spec.name) for spec in GOLD_TABLES}


__all__ = ["ListingProject", "load_warehouse", "reset_warehouse", "DIM_COUNTRY", "GOLD_SPECS"]
