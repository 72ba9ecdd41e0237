"""Readers for the raw input tables of one landing folder.

The folder holds one Parquet table per input: ``listing_rows`` (the lines of
the listing CSVs), ``places`` (gazetteer), ``country_codes``,
``cost_of_living``, ``happiness``, ``proxy_map`` and ``page_snapshots``.
Readers select only the columns the jobs use, so Parquet scans prune the rest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from lodgewise.sources.csv_files import read_by_header


def read_input(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def listing_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "listing_rows")


def places(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "places").select("place_id", "name", "cc", "lat", "lng")


def country_codes(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "country_codes")


def cost_of_living(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "cost_of_living")


def happiness(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "happiness")


def proxy_map(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "proxy_map").select("target", "proxy")


def page_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    return read_input(spark, folder, "page_snapshots")


# Published headers of the two country metric files, in place of our column names.
COST_FILE_HEADERS = {
    "country": "Country",
    "cost_of_living_index": "Cost of Living Index",
    "rent_index": "Rent Index",
    "groceries_index": "Groceries Index",
    "restaurant_price_index": "Restaurant Price Index",
}
WELLBEING_FILE_HEADERS = {
    "country": "Country",
    "happiness_score": "Happiness Score",
    "economy_gdp_per_capita": "Economy (GDP per Capita)",
}


def read_metric_csv(spark: SparkSession, path: str, headers: dict[str, str]) -> DataFrame:
    """A country metric file by its published headers: ``country`` as text, all else as numbers."""
    return read_by_header(spark, path, {
        name: (header, T.StringType() if name == "country" else T.DoubleType()) for name, header in headers.items()
    }).drop("src_file")
