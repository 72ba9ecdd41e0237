"""Country metrics: merging the two metric files, enriching listings, backfill.

The metric files and proxy values are bounded lookups (a line per country
or target), so their joins to listings broadcast them behind a row-count
check and the listing side is never shuffled for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgewise.functions.columns import nan_to_null
from lodgewise.operators.lookups import broadcast_if_bounded
from lodgewise.schemas import METRICS


def merge_country_metrics(cost: DataFrame, happiness: DataFrame) -> DataFrame:
    """Inner join of the two metric files on exact country name.

    A country in only one file gives no row; repeated lines multiply.
    NaN becomes NULL.
    """
    c = cost.select(
        "country",
        *[nan_to_null(m).alias(m) for m in
          ("cost_of_living_index", "rent_index", "groceries_index", "restaurant_price_index")],
    )
    h = happiness.select(
        "country",
        nan_to_null("happiness_score").alias("happiness_score"),
        nan_to_null("economy_gdp_per_capita").alias("gdp_per_capita"),
    )
    return c.join(h, "country", "inner").select("country", *METRICS)


def enrich_listings(geocoded: DataFrame, metrics: DataFrame) -> DataFrame:
    """Left join of listing rows to country metrics; unmatched rows keep NULL metrics.

    A NULL country matches nothing.  A country with k metric rows gives k copies.
    """
    return geocoded.join(broadcast_if_bounded(metrics), "country", "left")


def unmatched_countries(enriched: DataFrame, probe: str = "happiness_score") -> DataFrame:
    """Distinct countries (NULL included) among rows whose probe metric is missing."""
    return enriched.where(F.col(probe).isNull()).select("country").distinct()


def distinct_proxy_map(proxy_map: DataFrame) -> DataFrame:
    """One (target, proxy) line per target; a target with two proxies fails the job."""
    pairs = proxy_map.select("target", "proxy").distinct()
    per_target = pairs.groupBy("target").agg(
        F.count("proxy").alias("n"), F.min("proxy").alias("proxy")
    )
    checked = F.when(
        F.col("n") > 1,
        F.raise_error(F.concat(F.lit("proxy map target with two proxies: "), F.col("target"))),
    ).otherwise(F.col("proxy"))
    return per_target.select("target", checked.alias("proxy"))


def proxy_backfill(enriched: DataFrame, proxy_values: DataFrame,
                   metrics: list[str] = METRICS) -> DataFrame:
    """Fill NULL metrics of target-country rows from their proxy's values.

    Present values never change, other countries are untouched and the
    country keeps its own name.  Applying it twice gives the same result.
    ``proxy_values`` has one row per target with the metric columns.
    """
    vals = proxy_values.select(
        F.col("target").alias("_target"),
        *[F.col(m).alias(f"_fill_{m}") for m in metrics if m in proxy_values.columns],
    )
    filled = enriched.join(broadcast_if_bounded(vals), F.col("country") == F.col("_target"), "left")
    updates = {
        m: F.coalesce(nan_to_null(m), F.col(f"_fill_{m}")).cast("double")
        for m in metrics
        if m in enriched.columns and f"_fill_{m}" in vals.columns
    }
    return filled.withColumns(updates).drop(*vals.columns).select(*enriched.columns)


def target_rows_present(proxy_map: DataFrame, enriched: DataFrame) -> DataFrame:
    """Per distinct target: whether enriched rows of that country exist, and how many."""
    targets = proxy_map.select("target").distinct()
    counts = enriched.groupBy(F.col("country").alias("target")).agg(F.count("*").alias("row_count"))
    return (
        targets.join(counts, "target", "left")
        .select(
            "target",
            (F.coalesce(F.col("row_count"), F.lit(0)) > 0).alias("has_rows"),
            F.coalesce(F.col("row_count"), F.lit(0)).cast("long").alias("row_count"),
        )
    )


def backfill_audit(proxy_map: DataFrame, before: DataFrame, after: DataFrame,
                   metrics: list[str] = METRICS) -> DataFrame:
    """Per target and metric: target rows and their NULL cells before and after the fill."""
    targets = proxy_map.select("target").distinct()

    def nulls(df: DataFrame, suffix: str) -> DataFrame:
        aggs = [F.count("*").alias(f"rows{suffix}")] + [
            F.count_if(F.col(m).isNull()).alias(f"{m}{suffix}") for m in metrics
        ]
        return df.join(broadcast_if_bounded(targets), df["country"] == targets["target"], "left_semi").groupBy(
            F.col("country").alias("target")).agg(*aggs)

    b = nulls(before, "_b")
    a = nulls(after, "_a")
    wide = targets.join(b, "target", "left").join(a, "target", "left")
    stack = F.explode(F.array(*[
        F.struct(
            F.lit(m).alias("metric"),
            F.coalesce(F.col("rows_b"), F.lit(0)).alias("rows"),
            F.coalesce(F.col(f"{m}_b"), F.lit(0)).alias("nulls_before"),
            F.coalesce(F.col(f"{m}_a"), F.lit(0)).alias("nulls_after"),
        ) for m in metrics
    ]))
    return wide.select("target", stack.alias("s")).select(
        "target", "s.metric",
        F.col("s.rows").cast("long").alias("rows"),
        F.col("s.nulls_before").cast("long").alias("nulls_before"),
        F.col("s.nulls_after").cast("long").alias("nulls_after"),
    )
