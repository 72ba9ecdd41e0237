"""Gold warehouse loads: dimensions with surrogate keys, the fact table, constraints.

Dimension loads only insert: members already present keep their keys and
values, new members get keys above the current maximum.  The fact load
resolves five surrogate keys by inner lookups (rows with a NULL or unknown
key drop out), narrows 13 measures to the declared decimals and appends.
Dimension members are validated before they are written, facts while they
are, and a bad batch never becomes part of a table.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgewise.functions.columns import fits_decimal, flag_is_one, match_key
from lodgewise.schemas import (
    DIM_CITY, DIM_COUNTRY, DIM_DAY_TYPE, DIM_HOST, DIM_ROOM_TYPE, FACT_LISTINGS,
    FACT_MEASURE_SOURCES, GOLD_SPECS, SILVER_METRIC_NAMES, TableSpec,
)


class LoadValidationError(ValueError):
    """A batch breaks a declared type, length, key or required-column rule."""


def raise_on_violations(checks: dict[str, Column], df: DataFrame, table: str) -> None:
    """Evaluate named violation counts in one aggregate; raise if any is non-zero."""
    if not checks:
        return
    row = df.agg(*[F.count_if(cond).alias(name) for name, cond in checks.items()]).first()
    bad = {name: row[name] for name in checks if row[name]}
    if bad:
        raise LoadValidationError(f"{table}: load refused, violations {bad}")


def too_long(c: str, limit: int) -> Column:
    return F.col(c).isNotNull() & (F.length(c) > limit)


def _narrow(c: str | Column, dtype: T.DataType) -> Column:
    """The value in its declared type; one that doesn't fit is null, and counted as a violation."""
    c = F.col(c) if isinstance(c, str) else c
    return c.try_cast(dtype)


def assign_keys(new: DataFrame, existing: DataFrame, spec: TableSpec) -> DataFrame:
    """Give new members keys following the existing maximum (1..n into an empty table).

    New members of a dimension are few (bounded by the distinct natural
    keys), so one ordered window numbers them.
    """
    key = spec.key
    start = existing.agg(F.coalesce(F.max(key), F.lit(0)).alias("s")).first()["s"]
    order = Window.orderBy(*[F.col(k).asc_nulls_first() for k in spec.natural_key])
    numbered = new.withColumn(
        key, (F.lit(start) + F.row_number().over(order)).cast(T.IntegerType())
    )
    return numbered.select(*[c.name for c in spec.columns if c.name in numbered.columns])


def _new_members(source: DataFrame, existing: DataFrame, keys: list[str]) -> DataFrame:
    return source.join(existing.select(*keys), keys, "left_anti")


# ---- dimension member sources from silver -------------------------------------------

def dimension_values(silver: DataFrame) -> DataFrame:
    """Each combination of silver values that dimensions are made of, once.

    The dimension loads give the same members for it as for silver, which is read only here.
    """
    return silver.select(
        "country", *SILVER_METRIC_NAMES.values(), "city", "room_type", "room_shared", "room_private",
        "host_is_superhost", "multi", "biz", "day_type").distinct()


def country_members(silver: DataFrame) -> DataFrame:
    """Distinct (country, six metrics) of silver rows with a country, as silver doubles."""
    return (
        silver.where(F.col("country").isNotNull())
        .select("country", *[F.col(SILVER_METRIC_NAMES[m]).alias(m) for m in
                             ("cost_of_living_index", "rent_index", "groceries_index",
                              "restaurant_price_index", "happiness_score", "gdp_per_capita")])
        .distinct()
    )


def load_dim_country(silver: DataFrame, existing: DataFrame) -> DataFrame:
    """New country members with narrowed metrics and keys; validated first."""
    members = country_members(silver)
    new = _new_members(members, existing, ["country"])
    metric_cols = [c for c in DIM_COUNTRY.columns if c.name not in ("country_key", "country")]
    checks = {"country_too_long": too_long("country", 100)}
    for c in metric_cols:
        checks[f"{c.name}_overflow"] = ~fits_decimal(c.name, c.dtype.precision, c.dtype.scale)
    raise_on_violations(checks, new, "dim_country")
    conflicts = new.groupBy("country").count().where(F.col("count") > 1).limit(1).collect()
    if conflicts:
        raise LoadValidationError(
            f"dim_country: country {conflicts[0]['country']!r} has two metric versions"
        )
    narrowed = new.select("country", *[_narrow(c.name, c.dtype).alias(c.name) for c in metric_cols])
    return assign_keys(narrowed, existing, DIM_COUNTRY)


def refreshed_countries(countries: DataFrame, latest: DataFrame) -> DataFrame:
    """``dim_country`` rows with the ``latest(country_key, metric, value)`` figures, and ``changed_metrics``.

    A country is found by its name in lower case without surrounding white space.  A metric
    without a latest value keeps what is stored.  Raises on a value that its column can't hold.
    """
    metrics = {c.name: c.dtype for c in DIM_COUNTRY.columns if isinstance(c.dtype, T.DecimalType)}
    wide = latest.groupBy(F.col("country_key").alias("name")).agg(*(
        F.max(F.when(F.col("metric") == metric, F.col("value"))).alias(f"new_{metric}") for metric in metrics))
    found = countries.withColumn("name", match_key("country")).join(wide, "name", "left")
    raise_on_violations({f"{metric}_overflow": ~fits_decimal(f"new_{metric}", dtype.precision, dtype.scale)
                         for metric, dtype in metrics.items()}, found, "dim_country")
    new = {metric: F.coalesce(_narrow(f"new_{metric}", dtype), F.col(metric)) for metric, dtype in metrics.items()}
    changed = sum(((~value.eqNullSafe(F.col(metric))).cast("int") for metric, value in new.items()), F.lit(0))
    return found.select("country_key", "country", *(value.alias(metric) for metric, value in new.items()),
                        changed.alias("changed_metrics"))


def load_dim_city(silver: DataFrame, countries: DataFrame, existing: DataFrame) -> DataFrame:
    members = (
        silver.where(F.col("city").isNotNull())
        .select("city", "country").distinct()
        .join(countries.select("country", "country_key"), "country", "inner")
        .select("city", "country_key")
    )
    new = _new_members(members, existing, DIM_CITY.natural_key)
    raise_on_violations({"city_too_long": too_long("city", 100)}, new, "dim_city")
    return assign_keys(new, existing, DIM_CITY)


def load_dim_room_type(silver: DataFrame, existing: DataFrame) -> DataFrame:
    members = (
        silver.where(F.col("room_type").isNotNull())
        .select("room_type", "room_shared", "room_private").distinct()
    )
    new = _new_members(members, existing, DIM_ROOM_TYPE.natural_key)
    raise_on_violations(
        {
            "room_type_too_long": too_long("room_type", 50),
            "room_shared_null": F.col("room_shared").isNull(),
            "room_private_null": F.col("room_private").isNull(),
        },
        new, "dim_room_type",
    )
    return assign_keys(new, existing, DIM_ROOM_TYPE)


def host_profile(df: DataFrame) -> DataFrame:
    """Host flags as the warehouse stores them: multi and biz true only for exactly 1."""
    return df.withColumns({
        "is_multi_listing": flag_is_one("multi"),
        "is_business_listing": flag_is_one("biz"),
    })


def load_dim_host(silver: DataFrame, existing: DataFrame) -> DataFrame:
    members = host_profile(silver).select(*DIM_HOST.natural_key).distinct()
    new = _new_members(members, existing, DIM_HOST.natural_key)
    raise_on_violations({"host_is_superhost_null": F.col("host_is_superhost").isNull()}, new, "dim_host")
    return assign_keys(new, existing, DIM_HOST)


def load_dim_day_type(silver: DataFrame, existing: DataFrame) -> DataFrame:
    members = silver.where(F.col("day_type").isNotNull()).select("day_type").distinct()
    new = _new_members(members, existing, ["day_type"])
    raise_on_violations({"day_type_too_long": too_long("day_type", 10)}, new, "dim_day_type")
    return assign_keys(new, existing, DIM_DAY_TYPE)


# ---- fact ----------------------------------------------------------------------------

def resolve_keys(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Silver rows with their five surrogate keys; rows with a NULL or unknown key drop.

    Dimensions are small lookups; Catalyst broadcasts them by their file
    size, so the silver side streams through without a shuffle.
    """
    rows = host_profile(silver)
    rows = rows.join(dims["dim_country"].select("country", "country_key"), "country", "inner")
    rows = rows.join(dims["dim_city"].select("city", "country_key", "city_key"), ["city", "country_key"], "inner")
    rows = rows.join(dims["dim_room_type"], DIM_ROOM_TYPE.natural_key, "inner")
    rows = rows.join(dims["dim_host"], DIM_HOST.natural_key, "inner")
    rows = rows.join(dims["dim_day_type"], ["day_type"], "inner")
    return rows


def fact_checks(rows: DataFrame) -> dict[str, Column]:
    checks: dict[str, Column] = {"price_null": F.col("realSum").isNull()}
    for measure, source in FACT_MEASURE_SOURCES.items():
        dtype = FACT_LISTINGS.column(measure).dtype
        if isinstance(dtype, T.DecimalType):
            checks[f"{measure}_overflow"] = ~fits_decimal(source, dtype.precision, dtype.scale)
    return checks


def fact_rows(resolved: DataFrame, start_key: Column | int = 1, keep: tuple[str, ...] = ()) -> DataFrame:
    """Fact rows in the declared column order, with unique ``listing_key`` values.

    Keys are ``start_key`` plus Spark's monotonically increasing id: unique
    across partitions and task retries, without a global sort.
    """
    start = start_key if isinstance(start_key, Column) else F.lit(start_key)
    measures = [
        _narrow(source, FACT_LISTINGS.column(measure).dtype).alias(measure)
        for measure, source in FACT_MEASURE_SOURCES.items()
    ]
    return resolved.select(
        (start.cast("long") + F.monotonically_increasing_id()).alias("listing_key"),
        "city_key", "room_type_key", "host_key", "day_type_key", *measures, *keep,
    )


def load_fact_listings(silver: DataFrame, dims: dict[str, DataFrame], existing: DataFrame) -> DataFrame:
    """Validated, keyed fact batch ready to append after ``existing``."""
    resolved = resolve_keys(silver, dims)
    raise_on_violations(fact_checks(resolved), resolved, "fact_listings")
    start = existing.agg(F.coalesce(F.max("listing_key"), F.lit(0)).alias("s")).first()["s"] + 1
    return fact_rows(resolved, start)


def counted_fact_listings(silver: DataFrame, dims: dict[str, DataFrame], existing: DataFrame,
                          keep: tuple[str, ...] = ()) -> tuple[DataFrame, Callable[[], None]]:
    """The keyed fact batch with the silver columns in ``keep``, and a check to call when it has been written.

    Violations are counted while the rows are written, so the joins run once.  The check
    raises if there were any.
    """
    resolved = resolve_keys(silver, dims)
    found = Observation()
    counts = [F.count_if(broken).alias(name) for name, broken in fact_checks(resolved).items()]
    start = existing.agg(F.coalesce(F.max("listing_key"), F.lit(0)).alias("s")).first()["s"] + 1

    def check() -> None:
        bad = {name: count for name, count in found.get.items() if count}
        if bad:
            raise LoadValidationError(f"fact_listings: load refused, violations {bad}")

    return fact_rows(resolved.observe(found, *counts), start, keep), check


def fact_with_labels(fact: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Fact rows with dimension labels in place of keys."""
    city = dims["dim_city"].join(dims["dim_country"].select("country_key", "country"), "country_key")
    return (
        fact.join(city.select("city_key", "city", "country"), "city_key")
        .join(dims["dim_room_type"], "room_type_key")
        .join(dims["dim_host"], "host_key")
        .join(dims["dim_day_type"], "day_type_key")
    )


def quarantine_reasons(silver: DataFrame, dims: dict[str, DataFrame]) -> DataFrame:
    """Silver rows the fact load drops, with the first reason that holds."""
    rows = host_profile(silver)
    probe = (
        rows.join(dims["dim_country"].select("country", "country_key"), "country", "left")
        .join(dims["dim_city"].select("city", "country_key", "city_key"), ["city", "country_key"], "left")
        .join(dims["dim_room_type"], DIM_ROOM_TYPE.natural_key, "left")
        .join(dims["dim_host"], DIM_HOST.natural_key, "left")
        .join(dims["dim_day_type"], ["day_type"], "left")
    )
    reason = (
        F.when(F.col("country").isNull(), "no_country")
        .when(F.col("city").isNull(), "no_city")
        .when(F.col("room_type").isNull(), "no_room_type")
        .when(F.col("day_type").isNull(), "no_day_type")
        .when(
            F.col("country_key").isNull() | F.col("city_key").isNull() | F.col("room_type_key").isNull()
            | F.col("host_key").isNull() | F.col("day_type_key").isNull(),
            "unmatched_key",
        )
    )
    return probe.withColumn("reason", reason).where(F.col("reason").isNotNull()).select(
        "reason", "realSum", "room_type", "day_type", "lat", "lng", "city", "country"
    )


def dimension_members(dims: dict[str, DataFrame]) -> DataFrame:
    """``dimension, member, surrogate_key`` for every member of the five dimensions.

    A member is its natural key joined by '|', flags as 'true'/'false' and a
    city as city|country.
    """
    def text(c):
        return F.coalesce(F.col(c).cast("string"), F.lit(""))

    city = dims["dim_city"].join(dims["dim_country"].select("country_key", "country"), "country_key", "left")
    parts = [
        dims["dim_country"].select(F.lit("dim_country").alias("dimension"), text("country").alias("member"),
                                   F.col("country_key").alias("surrogate_key")),
        city.select(F.lit("dim_city").alias("dimension"), F.concat_ws("|", text("city"), text("country")).alias("member"),
                    F.col("city_key").alias("surrogate_key")),
        dims["dim_room_type"].select(
            F.lit("dim_room_type").alias("dimension"),
            F.concat_ws("|", text("room_type"), text("room_shared"), text("room_private")).alias("member"),
            F.col("room_type_key").alias("surrogate_key")),
        dims["dim_host"].select(
            F.lit("dim_host").alias("dimension"),
            F.concat_ws("|", text("host_is_superhost"), text("is_multi_listing"), text("is_business_listing")).alias("member"),
            F.col("host_key").alias("surrogate_key")),
        dims["dim_day_type"].select(F.lit("dim_day_type").alias("dimension"), text("day_type").alias("member"),
                                    F.col("day_type_key").alias("surrogate_key")),
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.withColumn("surrogate_key", F.col("surrogate_key").cast("int"))


# ---- constraints ---------------------------------------------------------------------

def constraint_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per declared constraint with its violation count, as one lazy plan.

    not_null: NULL cells; primary_key and unique: rows beyond the first per
    repeated key; foreign_key: child rows whose key has no parent.  A table is
    read once for its columns and once for its foreign keys.
    """
    parts: list[DataFrame] = []
    for name, spec in GOLD_SPECS.items():
        df = tables[name]
        found = {("not_null", c): F.count_if(F.col(c).isNull()) for c in spec.required}
        found["primary_key", spec.key] = F.count(spec.key) - F.count_distinct(spec.key)
        parts.append(_violation_rows(name, df, found))
        if spec.natural_key:
            repeats = F.coalesce(F.sum(F.col("count") - 1), F.lit(0))
            parts.append(_violation_rows(name, df.groupBy(*spec.natural_key).count(),
                                         {("unique", ",".join(spec.natural_key)): repeats}))
        if spec.foreign_keys:
            children, orphans = df.select(*(column for column, _ in spec.foreign_keys)), {}
            for column, parent in spec.foreign_keys:
                known = tables[parent].select(F.col(GOLD_SPECS[parent].key).alias(f"parent_{column}")).distinct()
                children = children.join(known, F.col(column) == F.col(f"parent_{column}"), "left")
                orphans["foreign_key", column] = F.count_if(
                    F.col(column).isNotNull() & F.col(f"parent_{column}").isNull())
            parts.append(_violation_rows(name, children, orphans))
    return reduce(DataFrame.unionByName, parts)


def _violation_rows(table: str, df: DataFrame, counts: dict[tuple[str, str], Column]) -> DataFrame:
    """All counts of one table taken in one pass, then one row for each."""
    taken = df.agg(*(count.cast("long").alias(f"v{i}") for i, count in enumerate(counts.values())))
    return taken.select(F.inline(F.array(*(
        F.struct(F.lit(table).alias("table_name"), F.lit(kind).alias("constraint_type"),
                 F.lit(columns).alias("columns"), F.col(f"v{i}").alias("violations"))
        for i, (kind, columns) in enumerate(counts)))))
