"""Profiles and audits of listings, lookups and silver.

Every profile is one or two aggregates over the whole table: per-column
statistics are computed side by side in a single pass and unpivoted
afterwards, never by looping over columns with one job each.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgewise.functions.columns import fits_decimal, is_missing
from lodgewise.operators.quantiles import exact_quantiles
from lodgewise.sources.listing_files import day_type_of

_NUMERIC = (T.DoubleType, T.FloatType, T.IntegerType, T.LongType, T.ShortType, T.ByteType, T.DecimalType)


def _is_numeric(dtype: T.DataType) -> bool:
    return isinstance(dtype, _NUMERIC)


def profile_schema(df: DataFrame) -> DataFrame:
    """Per column: position, name, Spark type, non-null cells (NaN counts as null), total rows."""
    fields = df.schema.fields
    row = df.agg(
        F.count("*").alias("_rows"),
        *[F.count_if(~is_missing(f.name, f.dataType)).alias(f"_nn{i}") for i, f in enumerate(fields)],
    )
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(i + 1).alias("position"), F.lit(f.name).alias("column_name"),
            F.lit(f.dataType.simpleString()).alias("data_type"), F.col(f"_nn{i}").alias("non_null"),
        ) for i, f in enumerate(fields)
    ]))
    return row.select(stack.alias("s"), "_rows").select(
        F.col("s.position").cast("int").alias("position"), "s.column_name", "s.data_type",
        F.col("s.non_null").cast("long").alias("non_null"), F.col("_rows").cast("long").alias("rows"),
    )


def describe_all(df: DataFrame) -> DataFrame:
    """Summary statistics for every column, one row per (column, statistic).

    Numbers: count, mean, std (sample), min, exact 25/50/75% (linear
    interpolation) and max.  Text and flags: count, unique, top (ties to
    the smallest value) and freq.  NULL and NaN are skipped.
    """
    spark = df.sparkSession
    fields = df.schema.fields
    numeric = [f for f in fields if _is_numeric(f.dataType)]
    other = [f for f in fields if not _is_numeric(f.dataType)]
    schema = "column_name string, statistic string, num_value double, text_value string"
    parts: list[DataFrame] = []
    if numeric:
        aggs = []
        for i, f in enumerate(numeric):
            v = F.when(~is_missing(f.name, f.dataType), F.col(f.name).cast("double"))
            aggs += [
                F.count(v).alias(f"c{i}"), F.avg(v).alias(f"m{i}"), F.stddev_samp(v).alias(f"s{i}"),
                F.min(v).alias(f"lo{i}"), F.max(v).alias(f"hi{i}"),
            ]
        wide = df.agg(*aggs)
        structs = []
        for i, f in enumerate(numeric):
            stats = [
                ("count", F.col(f"c{i}").cast("double")), ("mean", F.col(f"m{i}")),
                ("std", F.when(F.col(f"c{i}") >= 2, F.col(f"s{i}"))), ("min", F.col(f"lo{i}")),
                ("max", F.col(f"hi{i}")),
            ]
            structs += [
                F.struct(F.lit(f.name).alias("column_name"), F.lit(name).alias("statistic"),
                         value.cast("double").alias("num_value"), F.lit(None).cast("string").alias("text_value"))
                for name, value in stats
            ]
        parts.append(wide.select(F.explode(F.array(*structs)).alias("s")).select("s.*"))
        # Exact quartiles of every numeric column at once, grouped by column name.
        long_num = df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     F.when(~is_missing(f.name, f.dataType), F.col(f.name).cast("double")).alias("v"))
            for f in numeric
        ])).alias("s")).select("s.column_name", "s.v")
        quartiles = exact_quantiles(long_num, "v", [0.25, 0.5, 0.75], ["column_name"])
        names = spark.createDataFrame([(f.name,) for f in numeric], "column_name string")
        quartile_rows = names.join(quartiles, "column_name", "left").select(
            "column_name",
            F.explode(F.array(*[
                F.struct(F.lit(label).alias("statistic"), F.col(f"q{j}").cast("double").alias("num_value"),
                         F.lit(None).cast("string").alias("text_value"))
                for j, label in enumerate(("25%", "50%", "75%"))
            ])).alias("s"),
        ).select("column_name", "s.*")
        parts.append(quartile_rows)
    if other:
        long = df.select(F.explode(F.array(*[
            F.struct(F.lit(f.name).alias("column_name"),
                     (F.lower(F.col(f.name).cast("string")) if isinstance(f.dataType, T.BooleanType)
                      else F.col(f.name).cast("string")).alias("v"))
            for f in other
        ])).alias("s")).select(F.col("s.column_name").alias("column_name"), F.col("s.v").alias("v"))
        freq = long.where(F.col("v").isNotNull()).groupBy("column_name", "v").count()
        per_col = freq.groupBy("column_name").agg(
            F.sum("count").alias("count"), F.count("*").alias("unique"),
            F.min(F.struct(-F.col("count"), F.col("v"))).alias("top"),
        )
        names = spark.createDataFrame([(f.name,) for f in other], "column_name string")
        per_col = names.join(per_col, "column_name", "left")
        stats = F.explode(F.array(
            F.struct(F.lit("count").alias("statistic"), F.coalesce(F.col("count"), F.lit(0)).cast("double").alias("num_value"), F.lit(None).cast("string").alias("text_value")),
            F.struct(F.lit("unique").alias("statistic"), F.coalesce(F.col("unique"), F.lit(0)).cast("double").alias("num_value"), F.lit(None).cast("string").alias("text_value")),
            F.struct(F.lit("top").alias("statistic"), F.lit(None).cast("double").alias("num_value"), F.col("top.v").alias("text_value")),
            F.struct(F.lit("freq").alias("statistic"), (-F.col("top.col1")).cast("double").alias("num_value"), F.lit(None).cast("string").alias("text_value")),
        ))
        parts.append(per_col.select("column_name", stats.alias("s")).select("column_name", "s.*"))
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def duplicate_count(df: DataFrame) -> DataFrame:
    """Rows repeating an earlier row in every column (NULL equals NULL); one row."""
    groups = df.groupBy(*df.columns).count()
    return groups.agg(F.coalesce(F.sum(F.col("count") - 1), F.lit(0)).cast("long").alias("duplicate_rows"))


def null_counts(df: DataFrame) -> DataFrame:
    """Per column: cells that are NULL (or NaN in floating columns)."""
    fields = df.schema.fields
    row = df.agg(*[F.count_if(is_missing(f.name, f.dataType)).alias(f"n{i}") for i, f in enumerate(fields)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(f.name).alias("column_name"), F.col(f"n{i}").cast("long").alias("null_count"))
        for i, f in enumerate(fields)
    ]))
    return row.select(stack.alias("s")).select("s.*")


def value_counts(df: DataFrame, column: str, name: str = "count") -> DataFrame:
    """Frequencies of the non-null values of a column, most frequent first, ties by value."""
    return (
        df.where(F.col(column).isNotNull()).groupBy(column)
        .agg(F.count("*").alias(name))
        .orderBy(F.desc(name), column)
    )


def country_value_counts(geocoded: DataFrame) -> DataFrame:
    return (
        geocoded.where(F.col("country").isNotNull()).groupBy("country")
        .agg(F.count("*").alias("row_count"))
        .orderBy(F.desc("row_count"), "country")
    )


def top_cities(geocoded: DataFrame, k: int = 5) -> DataFrame:
    """The k city names with the most rows, ties by name (a top-k, not a cap)."""
    return (
        geocoded.where(F.col("city").isNotNull()).groupBy("city")
        .agg(F.count("*").alias("row_count"))
        .orderBy(F.desc("row_count"), "city").limit(k)
    )


def approx_distinct_coordinates_by_city(geocoded: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact rows and HyperLogLog++ distinct (lat, lng) pairs per (city, country)."""
    return geocoded.where(F.col("city").isNotNull()).groupBy("city", "country").agg(
        F.count("*").alias("listing_rows"),
        F.approx_count_distinct(F.struct("lat", "lng"), rsd).alias("distinct_points"),
    )


def top_places(geocoded: DataFrame, located: DataFrame, share: float = 0.01) -> DataFrame:
    """Places taking at least ``share`` of geocoded rows, with their row counts.

    The gazetteer bounds the number of groups, so counts per place are exact
    at the cost of one partial aggregate; heavy places collapse map-side.
    """
    matched = geocoded.where(F.col("place_id").isNotNull())
    per_place = matched.groupBy("place_id", F.col("city")).agg(F.count("*").alias("est_rows"))
    total = F.sum("est_rows").over(Window.partitionBy())
    return (
        per_place.withColumn("_total", total)
        .where(F.col("est_rows") >= F.lit(share) * F.col("_total"))
        .select("place_id", "city", F.col("est_rows").cast("long").alias("est_rows"))
    )


def geocode_distance_by_place(geocoded: DataFrame, located: DataFrame) -> DataFrame:
    rows = geocoded.where(F.col("place_id").isNotNull())
    return rows.groupBy("place_id", "city", "country").agg(
        F.count("*").alias("listing_rows"),
        F.avg("distance_deg").alias("mean_distance_deg"),
        F.max("distance_deg").alias("max_distance_deg"),
    )


def global_means(metrics: DataFrame) -> DataFrame:
    return metrics.agg(
        F.avg("happiness_score").alias("avg_happiness_score"),
        F.avg("gdp_per_capita").alias("avg_gdp_per_capita"),
    )


def countries_by_gdp(metrics: DataFrame) -> DataFrame:
    """Mean GDP per capita and rank of each country, richest first; equal means share a rank.

    A country without a figure comes last and has no rank.
    """
    means = metrics.where(F.col("country").isNotNull()).groupBy("country").agg(
        F.avg("gdp_per_capita").alias("mean_gdp_per_capita"))
    # One row for each country, so a single ordered window will do.
    rank = F.rank().over(Window.orderBy(F.col("mean_gdp_per_capita").desc_nulls_last())).cast("long")
    return means.withColumn("gdp_rank", F.when(F.col("mean_gdp_per_capita").isNotNull(), rank)).orderBy(
        F.col("mean_gdp_per_capita").desc_nulls_last(), "country")


def ranked_country_means(metrics: DataFrame) -> DataFrame:
    return (
        metrics.where(F.col("country").isNotNull()).groupBy("country")
        .agg(F.avg("happiness_score").alias("mean_happiness_score"),
             F.avg("gdp_per_capita").alias("mean_gdp_per_capita"))
        .orderBy(F.desc_nulls_last("mean_happiness_score"), "country")
    )


def lookup_key_duplicates(tables: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """Lookup keys occurring more than once, and whether their rows disagree."""
    parts = []
    for name, (df, key) in tables.items():
        others = [c for c in df.columns if c != key]
        row_value = F.to_json(F.struct(*[F.col(c) for c in others])) if others else F.lit("")
        grouped = (
            df.where(F.col(key).isNotNull())
            .groupBy(F.col(key).cast("string").alias("key_value"))
            .agg(F.count("*").alias("occurrences"), F.count_distinct(row_value).alias("versions"))
            .where(F.col("occurrences") > 1)
        )
        parts.append(grouped.select(
            F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "key_value",
            F.col("occurrences").cast("long").alias("occurrences"),
            (F.col("versions") > 1).alias("conflicting"),
        ))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def head_rows(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """First n rows in the given order (Spark runs this as a top-k, not a full sort)."""
    return df.orderBy(*[F.asc_nulls_first(c) for c in order]).limit(n)


def tail_rows(df: DataFrame, order: list[str], n: int = 5) -> DataFrame:
    """Last n rows in the given order, returned ascending."""
    last = df.orderBy(*[F.desc_nulls_last(c) for c in order]).limit(n)
    return last.orderBy(*[F.asc_nulls_first(c) for c in order])


def listing_quality_by_file(listing_rows: DataFrame) -> DataFrame:
    """Per landed file: rows, repeats within the file, missing and suspicious values.

    Identical rows are first collapsed with their multiplicity, so each file's
    audit is one aggregate over (file, row content) groups.
    """
    return quality_of_groups(row_groups(listing_rows))


def row_groups(rows: DataFrame) -> DataFrame:
    """Each different row once, with the number of times ``k`` that it occurs."""
    return rows.groupBy(*rows.columns).agg(F.count("*").alias("k"))


def quality_of_groups(groups: DataFrame) -> DataFrame:
    """The audit of ``listing_quality_by_file`` from the rows' groups."""
    def rows_where(cond):
        return F.sum(F.when(cond, F.col("k")).otherwise(0))

    lat_missing = F.col("lat").isNull() | F.isnan("lat")
    lng_missing = F.col("lng").isNull() | F.isnan("lng")
    return groups.groupBy("src_file").agg(
        F.sum("k").cast("long").alias("rows"),
        F.sum(F.col("k") - 1).cast("long").alias("duplicate_rows"),
        rows_where(lat_missing | lng_missing).cast("long").alias("null_coordinates"),
        rows_where(F.col("dist").isNull()).cast("long").alias("null_dist"),
        rows_where(F.col("guest_satisfaction_overall").isNull()).cast("long").alias("null_satisfaction"),
        rows_where(F.col("person_capacity") == 0).cast("long").alias("zero_capacity"),
        rows_where(F.col("room_type").isNull()).cast("long").alias("null_room_type"),
        F.max(F.when(~F.isnan("realSum"), F.col("realSum"))).alias("max_price"),
    ).select(
        "src_file", day_type_of("src_file").alias("day_type"), "rows", "duplicate_rows",
        "null_coordinates", "null_dist", "null_satisfaction", "zero_capacity", "null_room_type", "max_price",
    )


# Silver column -> (precision, scale) it narrows to in the fact table.
_FACT_DECIMALS = [
    ("price", "realSum", 10, 2),
    ("person_capacity", "person_capacity", 4, 1),
    ("cleanliness_rating", "cleanliness_rating", 4, 2),
    ("guest_satisfaction_overall", "guest_satisfaction_overall", 5, 2),
    ("dist", "dist", 8, 4),
    ("metro_dist", "metro_dist", 8, 4),
    ("lat", "lat", 9, 6),
    ("lng", "lng", 9, 6),
    ("attr_index", "attr_index", 10, 4),
    ("attr_index_norm", "attr_index_norm", 10, 4),
    ("rest_index", "rest_index", 10, 4),
    ("rest_index_norm", "rest_index_norm", 10, 4),
]
_TEXT_LIMITS = [("country", 100), ("city", 100), ("room_type", 50), ("day_type", 10)]


def conform_type_violations(silver: DataFrame) -> DataFrame:
    """Per checked column: silver rows whose value would break the warehouse types."""
    checks = []
    for name, source, p, s in _FACT_DECIMALS:
        value = F.col(source)
        bad = F.isnan(value) | ~fits_decimal(value, p, s)
        if name == "price":
            bad = value.isNull() | bad
        else:
            bad = value.isNotNull() & bad
        checks.append((name, bad))
    for name, limit in _TEXT_LIMITS:
        checks.append((name, F.col(name).isNotNull() & (F.length(name) > limit)))
    row = silver.agg(*[F.count_if(F.coalesce(bad, F.lit(False))).alias(f"v{i}") for i, (_, bad) in enumerate(checks)])
    stack = F.explode(F.array(*[
        F.struct(F.lit(name).alias("column_name"), F.col(f"v{i}").cast("long").alias("violations"))
        for i, (name, _) in enumerate(checks)
    ]))
    return row.select(stack.alias("s")).select("s.*")
