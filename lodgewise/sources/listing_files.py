"""Listing files: reading, aligning by header name, day-type tagging, export.

A listing CSV has a blank-headed index column followed by named columns.
Files may order or omit columns differently, so columns are always matched
by name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgewise.functions.columns import nan_free
from lodgewise.schemas import LISTING_FIELDS, LISTING_COLUMNS, SILVER_SCHEMA
from lodgewise.sources.csv_files import read_by_header


def day_type_of(path: str | Column) -> Column:
    """'weekday' when the path contains that word (case-sensitive), else 'weekend'."""
    path = F.col(path) if isinstance(path, str) else path
    return F.when(path.contains("weekday"), F.lit("weekday")).otherwise(F.lit("weekend"))


def align_listing_columns(df: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """The 19 listing columns by name and declared type; absent columns become NULL.

    ``keep`` names extra columns (such as the file path) carried in front.
    NaN in floating columns is turned into NULL.
    """
    present = set(df.columns)
    cols = [F.col(c) for c in (keep or [])]
    for name, dtype in LISTING_FIELDS:
        value = F.col(name).cast(dtype) if name in present else F.lit(None).cast(dtype)
        cols.append(value.alias(name))
    return nan_free(df.select(*cols))


def stack_listing_rows(listing_rows: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Bronze rows from the landed listing lines: 19 columns plus ``day_type``.

    Every input row gives one output row; repeats are kept.
    """
    keep = list(keep or [])
    extra = [c for c in ("src_file",) if c not in keep]
    aligned = align_listing_columns(listing_rows, keep + extra)
    out = aligned.withColumn("day_type", day_type_of("src_file"))
    return out.drop(*extra)


def read_listing_csvs(spark: SparkSession, path: str) -> DataFrame:
    """``src_file``, ``row_index`` and the 19 listing columns of every record in the CSV files under ``path``.

    Each file's columns are found by its own header; ``src_file`` is its place under ``path``.
    """
    index = {"row_index": ("", T.LongType())}
    return read_by_header(spark, path, index | {name: (name, dtype) for name, dtype in LISTING_FIELDS})


def write_listing_csv(df: DataFrame, path: str, header: bool = True) -> None:
    """Write CSV part files with a header and no index column.

    Quotes inside values are doubled, white space at the edges of values is
    kept, and NULL is an empty field.
    """
    (
        df.write.mode("overwrite")
        .option("header", header)
        .option("quote", '"')
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .option("nullValue", "")
        .option("emptyValue", '""')
        .csv(path)
    )


def read_master_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported master CSV folder back with the silver schema."""
    return spark.read.csv(
        path,
        header=True,
        schema=SILVER_SCHEMA,
        quote='"',
        escape='"',
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
        nullValue="",
        emptyValue="",
        multiLine=True,
        enforceSchema=False,
    )


__all__ = [
    "LISTING_COLUMNS",
    "align_listing_columns",
    "day_type_of",
    "read_listing_csvs",
    "read_master_csv",
    "stack_listing_rows",
    "write_listing_csv",
]
