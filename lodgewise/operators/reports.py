"""Price reports over the gold star schema.

Each report takes ``gold``, a mapping from table name to DataFrame.  The
fact table is the only large input; dimensions are joined by key and are
small enough for Catalyst to broadcast by file size, so a report is one scan
of the fact, map-side partial aggregation, one shuffle of partial aggregates
and a final aggregate.  Averages divide the exact decimal sum by the count
and round half up once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgewise.functions.columns import (
    exact_mean, population_correlation, ratio_half_up, rounded_mean,
)
from lodgewise.operators.quantiles import exact_quantiles


def _city_country(gold: dict[str, DataFrame]) -> DataFrame:
    return gold["dim_city"].join(
        gold["dim_country"].select("country_key", "country"), "country_key"
    ).select("city_key", "city", "country")


def price_by_city_day_type(gold: dict[str, DataFrame]) -> DataFrame:
    """Average price and count per city name and day type, highest average first."""
    f = gold["fact_listings"].select("city_key", "day_type_key", "price")
    return (
        f.join(gold["dim_city"].select("city_key", "city"), "city_key")
        .join(gold["dim_day_type"], "day_type_key")
        .groupBy("city", "day_type")
        .agg(rounded_mean("price").alias("avg_price"), F.count("*").alias("listing_count"))
        .orderBy(F.desc_nulls_last("avg_price"), "city", "day_type")
    )


def price_by_room_type(gold: dict[str, DataFrame]) -> DataFrame:
    f = gold["fact_listings"].select("room_type_key", "price")
    return (
        f.join(gold["dim_room_type"].select("room_type_key", "room_type"), "room_type_key")
        .groupBy("room_type")
        .agg(rounded_mean("price").alias("avg_price"), F.count("*").alias("listing_count"))
        .orderBy(F.desc_nulls_last("avg_price"), "room_type")
    )


def superhost_comparison(gold: dict[str, DataFrame]) -> DataFrame:
    f = gold["fact_listings"].select("host_key", "price", "guest_satisfaction_overall")
    return (
        f.join(gold["dim_host"].select("host_key", "host_is_superhost"), "host_key")
        .groupBy("host_is_superhost")
        .agg(
            rounded_mean("price").alias("avg_price"),
            rounded_mean("guest_satisfaction_overall").alias("avg_satisfaction"),
            F.count("*").alias("listing_count"),
        )
    )


def country_price_vs_metrics(gold: dict[str, DataFrame]) -> DataFrame:
    """Per country with facts: its stored metrics beside average price and count.

    The fact is aggregated per city first, so only one row per city meets
    the country lookup.
    """
    per_city = gold["fact_listings"].groupBy("city_key").agg(
        F.sum("price").alias("s"), F.count("price").alias("n")
    )
    countries = gold["dim_country"].select(
        "country_key", "country", "cost_of_living_index", "happiness_score", "gdp_per_capita"
    )
    return (
        per_city.join(gold["dim_city"].select("city_key", "country_key"), "city_key")
        .groupBy("country_key").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .join(countries, "country_key")
        .select(
            "country", "cost_of_living_index", "happiness_score", "gdp_per_capita",
            F.round(F.try_divide("s", "n"), 2).cast("double").alias("avg_listing_price"),
            F.col("n").cast("long").alias("listing_count"),
        )
        .orderBy(F.desc_nulls_last("avg_listing_price"), "country")
    )


def price_per_guest(gold: dict[str, DataFrame]) -> DataFrame:
    """Mean of price / capacity per city name.

    Each ratio is kept to 19 decimal places (Spark's default 7 would shift
    means that sit on a rounding boundary) before the mean is rounded.
    """
    f = gold["fact_listings"].select("city_key", "price", "person_capacity")
    ratio = F.try_divide(
        F.col("price").cast(T.DecimalType(30, 14)),
        F.when(F.col("person_capacity") != 0, F.col("person_capacity")),
    )
    return (
        f.join(gold["dim_city"].select("city_key", "city"), "city_key")
        .groupBy("city")
        .agg(F.round(exact_mean(ratio), 2).cast("double").alias("avg_price_per_guest"))
        .orderBy(F.desc_nulls_last("avg_price_per_guest"), "city")
    )


def distance_price_correlation(gold: dict[str, DataFrame]) -> DataFrame:
    """Per city key: correlation of distance (missing as 0) and price, 3 places.

    Aggregated per ``city_key`` before the name lookup, so namesake cities
    in different countries stay apart.
    """
    f = gold["fact_listings"].select(
        "city_key",
        F.coalesce(F.col("dist"), F.lit(0)).cast("double").alias("x"),
        F.col("price").cast("double").alias("y"),
    )
    agg = f.groupBy("city_key").agg(F.round(population_correlation("x", "y"), 3).alias("r"))
    return (
        agg.join(gold["dim_city"].select("city_key", "city"), "city_key")
        .select("city", F.col("r").alias("dist_price_correlation"))
        .orderBy(F.asc_nulls_first("dist_price_correlation"), "city")
    )


def warehouse_row_counts(gold: dict[str, DataFrame]) -> DataFrame:
    """One row with the row count of every gold table."""
    names = [
        ("dim_country", "country_count"), ("dim_city", "city_count"),
        ("dim_room_type", "room_type_count"), ("dim_host", "host_profile_count"),
        ("dim_day_type", "day_type_count"), ("fact_listings", "fact_row_count"),
    ]
    parts = [gold[t].agg(F.lit(alias).alias("name"), F.count("*").alias("n")) for t, alias in names]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part)
    return stacked.agg(*[
        F.coalesce(F.sum(F.when(F.col("name") == alias, F.col("n"))), F.lit(0)).cast("long").alias(alias)
        for _, alias in names
    ])


def country_price_metric_correlation(gold: dict[str, DataFrame]) -> DataFrame:
    """Across countries: correlation of mean price with three stored metrics."""
    per_country = (
        gold["fact_listings"].groupBy("city_key").agg(F.sum("price").alias("s"), F.count("price").alias("n"))
        .join(gold["dim_city"].select("city_key", "country_key"), "city_key")
        .groupBy("country_key").agg(F.sum("s").alias("s"), F.sum("n").alias("n"))
        .join(gold["dim_country"], "country_key")
        .withColumn("p", F.try_divide("s", "n").cast("double"))
    )
    metrics = ["cost_of_living_index", "happiness_score", "gdp_per_capita"]
    long = per_country.select(
        "p", F.explode(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("v")) for m in metrics
        ])).alias("m")
    ).select("p", "m.metric", "m.v").where(F.col("v").isNotNull())
    agg = long.groupBy("metric").agg(
        F.count("*").alias("countries"), population_correlation("p", "v").alias("r")
    )
    names = long.sparkSession.createDataFrame([(m,) for m in metrics], "metric string")
    return names.join(agg, "metric", "left").select(
        "metric",
        F.coalesce(F.col("countries"), F.lit(0)).cast("long").alias("countries"),
        F.when(F.col("countries") >= 2, F.round("r", 3)).alias("correlation"),
    )


def superhost_premium_by_city(gold: dict[str, DataFrame]) -> DataFrame:
    f = gold["fact_listings"].select("city_key", "host_key", "price").join(
        gold["dim_host"].select("host_key", "host_is_superhost"), "host_key"
    )
    sh = F.when(F.col("host_is_superhost"), F.col("price"))
    ot = F.when(~F.col("host_is_superhost"), F.col("price"))
    agg = f.groupBy("city_key").agg(
        (F.sum(sh) * 100).alias("sh_s"), F.count(sh).alias("sh_n"),
        (F.sum(ot) * 100).alias("ot_s"), F.count(ot).alias("ot_n"),
    )
    # (a/b) / (c/d) - 1 = (a*d - c*b) / (c*b) on sums in cents, rounded once.
    sh_s, sh_n, ot_s, ot_n = (F.col(c) for c in ("sh_s", "sh_n", "ot_s", "ot_n"))
    return agg.join(_city_country(gold), "city_key").select(
        "city", "country",
        ratio_half_up(sh_s, sh_n * 100, 2).alias("avg_price_superhost"),
        ratio_half_up(ot_s, ot_n * 100, 2).alias("avg_price_other"),
        F.when((sh_n > 0) & (ot_n > 0),
               ratio_half_up(sh_s * ot_n - ot_s * sh_n, ot_s * sh_n, 4)).alias("premium"),
    )


def day_type_price_gap_by_city(gold: dict[str, DataFrame]) -> DataFrame:
    f = gold["fact_listings"].select("city_key", "day_type_key", "price").join(
        gold["dim_day_type"], "day_type_key"
    )
    agg = f.groupBy("city_key").agg(
        exact_mean(F.when(F.col("day_type") == "weekday", F.col("price"))).alias("wd"),
        exact_mean(F.when(F.col("day_type") == "weekend", F.col("price"))).alias("we"),
    )
    return agg.join(_city_country(gold), "city_key").select(
        "city", "country",
        F.round("wd", 2).cast("double").alias("weekday_avg"),
        F.round("we", 2).cast("double").alias("weekend_avg"),
        F.round(F.col("we") - F.col("wd"), 2).cast("double").alias("gap"),
    )


def price_by_city_room_day(gold: dict[str, DataFrame]) -> DataFrame:
    f = gold["fact_listings"].select("city_key", "room_type_key", "day_type_key", "price")
    agg = (
        f.join(gold["dim_room_type"].select("room_type_key", "room_type"), "room_type_key")
        .groupBy("city_key", "room_type", "day_type_key")
        .agg(exact_mean("price").alias("m"), F.count("*").alias("listing_count"))
    )
    return (
        agg.join(_city_country(gold), "city_key").join(gold["dim_day_type"], "day_type_key")
        .select("city", "country", "room_type", "day_type",
                F.round("m", 2).cast("double").alias("avg_price"), "listing_count")
    )


def room_type_share_by_country(gold: dict[str, DataFrame]) -> DataFrame:
    from pyspark.sql import Window

    counts = (
        gold["fact_listings"].groupBy("city_key", "room_type_key").count()
        .join(_city_country(gold), "city_key")
        .join(gold["dim_room_type"].select("room_type_key", "room_type"), "room_type_key")
        .groupBy("country", "room_type").agg(F.sum("count").alias("listing_count"))
    )
    total = F.sum("listing_count").over(Window.partitionBy("country"))
    return counts.select(
        "country", "room_type", F.col("listing_count").cast("long").alias("listing_count"),
        ratio_half_up("listing_count", total, 4).alias("share"),
    )


def price_quantiles_by_city(gold: dict[str, DataFrame]) -> DataFrame:
    """Exact quartiles per city and day type, interpolated at (n-1)*q.

    Computed by bracketing with a quantile sketch and ranking only the rows
    near each target, so a city holding much of the fact table never has
    all its prices gathered into one task.
    """
    f = gold["fact_listings"].select("city_key", "day_type_key", "price")
    agg = exact_quantiles(f, "price", [0.25, 0.5, 0.75], ["city_key", "day_type_key"])
    return (
        agg.join(_city_country(gold), "city_key").join(gold["dim_day_type"], "day_type_key")
        .select("city", "country", "day_type", F.col("n").cast("long").alias("listings"),
                F.col("q0").alias("p25"), F.col("q1").alias("p50"), F.col("q2").alias("p75"))
    )


def approx_price_quantiles_by_city(gold: dict[str, DataFrame], accuracy: int = 10000) -> DataFrame:
    """Median and 90th percentile per city and day type from a mergeable quantile sketch.

    The sketch's rank error is about 1/accuracy of the group size, far
    inside one percent, and it merges map-side like any aggregate.
    """
    f = gold["fact_listings"].select("city_key", "day_type_key", F.col("price").cast("double").alias("p"))
    agg = f.groupBy("city_key", "day_type_key").agg(
        F.count("*").alias("listings"),
        F.percentile_approx("p", [0.5, 0.9], accuracy).alias("q"),
    )
    return (
        agg.join(_city_country(gold), "city_key").join(gold["dim_day_type"], "day_type_key")
        .select("city", "country", "day_type", "listings",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"))
    )


def namesake_cities(gold: dict[str, DataFrame]) -> DataFrame:
    return (
        _city_country(gold).groupBy("city")
        .agg(F.count_distinct("country").alias("country_count"),
             F.array_sort(F.collect_set("country")).alias("countries"))
        .where(F.col("country_count") >= 2)
    )


def listing_star_view(gold: dict[str, DataFrame]) -> DataFrame:
    """Every fact row with its labels and its country's metrics, as stored."""
    city = gold["dim_city"].join(
        gold["dim_country"].select("country_key", "country", "cost_of_living_index", "happiness_score"),
        "country_key",
    )
    return (
        gold["fact_listings"]
        .join(city, "city_key")
        .join(gold["dim_room_type"], "room_type_key")
        .join(gold["dim_host"], "host_key")
        .join(gold["dim_day_type"], "day_type_key")
        .select("listing_key", "city", "country", "room_type", "host_is_superhost",
                "is_multi_listing", "is_business_listing", "day_type", "price",
                "person_capacity", "dist", "cost_of_living_index", "happiness_score")
    )


# Scale factor turning a median absolute deviation into a normal standard deviation.
MAD_TO_SIGMA = 1.4826


def price_outliers_by_city(gold: dict[str, DataFrame], width: float = 3.0) -> DataFrame:
    """Per city key: median price, its median absolute deviation and the listings outside
    ``median +- width * 1.4826 * MAD``, split into low and high.

    A robust band: a few extreme prices move neither the median nor the MAD.
    Both medians are exact and computed without gathering a city's prices
    into one task.
    """
    from lodgewise.operators.lookups import broadcast_if_bounded

    f = gold["fact_listings"].select("city_key", F.col("price").cast("double").alias("price"))
    med = exact_quantiles(f, "price", [0.5], ["city_key"]).select(
        "city_key", "n", F.col("q0").alias("median_price"))
    dev = f.join(broadcast_if_bounded(med), "city_key").withColumn(
        "dev", F.abs(F.col("price") - F.col("median_price")))
    mad = exact_quantiles(dev, "dev", [0.5], ["city_key"]).select("city_key", F.col("q0").alias("mad"))
    band = med.join(mad, "city_key")
    half = F.lit(width * MAD_TO_SIGMA) * F.col("mad")
    counts = f.join(broadcast_if_bounded(band), "city_key").groupBy("city_key").agg(
        F.count_if(F.col("price") < F.col("median_price") - half).alias("low_outliers"),
        F.count_if(F.col("price") > F.col("median_price") + half).alias("high_outliers"),
    )
    return (
        band.join(counts, "city_key").join(_city_country(gold), "city_key")
        .select("city", "country", F.col("n").cast("long").alias("listings"), "median_price", "mad",
                F.col("low_outliers").cast("long").alias("low_outliers"),
                F.col("high_outliers").cast("long").alias("high_outliers"))
    )
