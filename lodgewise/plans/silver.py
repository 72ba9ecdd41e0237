"""From raw listing rows and lookups to the enriched, backfilled silver master.

The flow is one lazy plan per stage, cut at two points by written tables:
the places around the listings (a short list for each small cell) and
silver itself (read by six warehouse loads).

    listing rows -> align + day type -> nearest place -> country name --+
    cost of living --+                                                  +-> left join -> backfill -> silver
    happiness -------+-> inner join ------------------------------------+        ^
    stored pages -> table rows -> cost / wellbeing rules -> proxy values ---------+
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewise.operators import enrichment, geocode, page_metrics
from lodgewise.schemas import METRICS, SILVER_COLUMNS, SILVER_METRIC_NAMES
from lodgewise.sources.listing_files import stack_listing_rows


@dataclass
class Lookups:
    places: DataFrame
    codes: DataFrame
    cost: DataFrame
    happiness: DataFrame
    proxy_map: DataFrame
    pages: DataFrame


def located_points(rows: DataFrame, lookups: Lookups) -> DataFrame:
    """The places among which ``geocode_rows`` finds that of each row, with their countries."""
    return geocode.geocode_points(rows, lookups.places, lookups.codes)


def geocode_rows(rows: DataFrame, located: DataFrame) -> DataFrame:
    """Rows with ``city`` and ``country`` of their nearest place (NULL without coordinates)."""
    return geocode.attach_places(rows, located)


@dataclass
class PageExtracts:
    rows: DataFrame
    cost: DataFrame
    wellbeing: DataFrame


def proxy_values(lookups: Lookups, extracts: PageExtracts) -> DataFrame:
    proxies = enrichment.distinct_proxy_map(lookups.proxy_map)
    return page_metrics.proxy_metric_values(proxies, lookups.pages, extracts.cost, extracts.wellbeing)


def enriched_rows(geocoded: DataFrame, lookups: Lookups) -> DataFrame:
    metrics = enrichment.merge_country_metrics(lookups.cost, lookups.happiness)
    return enrichment.enrich_listings(geocoded, metrics)


def to_silver(filled: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """The 28 silver columns, with the warehouse's spelling of four metric names, and those in ``keep``."""
    renamed = filled.withColumnsRenamed({m: SILVER_METRIC_NAMES[m] for m in METRICS})
    return renamed.select(*SILVER_COLUMNS, *keep)


def silver_master(bronze: DataFrame, located: DataFrame, lookups: Lookups,
                  values: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Silver rows: bronze columns, city, country and backfilled metrics, and those in ``keep``."""
    enriched = enriched_rows(geocode_rows(bronze, located), lookups)
    return to_silver(enrichment.proxy_backfill(enriched, values), keep)


def bronze_from_rows(listing_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    return stack_listing_rows(listing_rows, keep)


def validate_lookups(lookups: Lookups) -> None:
    """Fail early on a place code missing from the code list or listed with two names."""
    lookup = geocode.country_name_lookup(lookups.places, lookups.codes)
    lookup.agg(F.count(F.col("country"))).first()
