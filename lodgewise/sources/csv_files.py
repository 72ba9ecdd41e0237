"""CSV files read by their own headers.

Files of one folder may order their columns differently, lack some or have more.
Spark reads several CSV files by position, so every record is read as plain fields
and each field is found through the header of its own file.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgewise.sources.store import new_scratch

# Fields that mean "no value".
NULL_WORDS = ["", "NA", "N/A", "n/a", "NaN", "nan", "NULL", "null", "None"]

# Quotes are doubled inside quoted fields, which may hold commas and line breaks.
_FORMAT = {"sep": ",", "quote": '"', "escape": '"', "multiLine": "true", "mode": "PERMISSIVE",
           "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "maxColumns": "100000"}


def _headers(spark: SparkSession, path: str) -> tuple[DataFrame, int]:
    """``file, names`` for each file, and the greatest number of columns."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"),
        F.monotonically_increasing_id().alias("place"), "value")
    first = new_scratch(spark, "csv-headers")
    lines.where("block = 0").groupBy("file").agg(F.min_by("value", "place").alias("line")).write.parquet(first)
    headers = spark.read.parquet(first)
    width = headers.agg(F.max(F.regexp_count("line", F.lit(",")))).first()[0]
    width = 0 if width is None else width + 1
    fields = ", ".join(f"c{i} string" for i in range(max(width, 1)))
    cells = F.from_csv(F.regexp_replace("line", "^﻿", ""), fields, {"quote": '"', "escape": '"'})
    names = F.array(*(F.coalesce(cells[f"c{i}"], F.lit("")) for i in range(max(width, 1))))
    return headers.select("file", names.alias("names")), width


def _value(field, dtype: T.DataType):
    field = F.when(~field.isin(NULL_WORDS), field)
    if isinstance(dtype, T.IntegralType):  # whole numbers of a column with gaps are often written as 3.0
        number = field.try_cast("double")
        return F.coalesce(field.try_cast(dtype), F.when(number == F.floor(number), number.try_cast(dtype)))
    return field.try_cast(dtype)


def read_by_header(spark: SparkSession, path: str, columns: dict[str, tuple[str, T.DataType]]) -> DataFrame:
    """The records of all CSV files under ``path``, as ``src_file`` and the given columns.

    ``columns`` maps a column's name to its header and type.  Headers are matched exactly; other
    columns of a file are left out, and one that it lacks is null.  An empty field and the words in
    ``NULL_WORDS`` are null in every column, as is a field that doesn't fit its type.  All other text stays
    as it is, with white space, quotes and line breaks.  ``src_file`` is the file's place under ``path``, or
    under the folder before the first wildcard.
    """
    headers, width = _headers(spark, path)
    places = headers.select("file", *(
        (F.array_position("names", header) - 1).cast("int").alias(name) for name, (header, _) in columns.items()))
    fields = [f"c{i}" for i in range(width)]
    if not fields:
        return spark.createDataFrame([], T.StructType([T.StructField("src_file", T.StringType())] + [
            T.StructField(name, dtype) for name, (_, dtype) in columns.items()]))
    records = (
        spark.read.options(**_FORMAT).option("header", "true").option("recursiveFileLookup", "true")
        .schema(", ".join(f"{f} string" for f in fields)).csv(path)
        .select(F.array(*fields).alias("fields"), F.col("_metadata.file_path").alias("file")))
    # The part of the path before any wildcard; Spark gives file names as URIs, so they are decoded.
    root = re.split(r"[*?\[{]", re.sub(r"^\w+:/*", "", path).strip("/") + "/")[0].rpartition("/")[0] + "/"
    file = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))
    return records.join(places, "file").select(
        F.substring_index(file, root, -1).alias("src_file"),
        *(_value(F.get("fields", name), dtype).alias(name) for name, (_, dtype) in columns.items()))
