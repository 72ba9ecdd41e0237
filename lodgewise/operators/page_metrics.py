"""Country metrics read from stored ranking pages.

Two rules read the table rows produced by ``html_tables``:

* cost pages: exact header names, one table per page (the first whose
  headers include ``country`` and a cost metric), first row per country;
* wellbeing pages: ``wikitable`` tables with headers matched by substring,
  falling through the tables of a page until a score is found.

Both are plain DataFrame jobs keyed by page, so pages spread over tasks and
no page's rows ever meet another page's except in the final per-key merges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgewise.functions.columns import cell_at, extract_number, match_key
from lodgewise.schemas import COST_METRICS, WELLBEING_METRICS

# Cost-page header text (lower-cased) for each cost metric.
COST_HEADERS = {
    "cost of living index": "cost_of_living_index",
    "rent index": "rent_index",
    "groceries index": "groceries_index",
    "restaurant price index": "restaurant_price_index",
}
COST_KEY_HEADER = "country"


def extract_cell_numbers(rows: DataFrame) -> DataFrame:
    """One row per data cell with its text and the first number in it."""
    return rows.select(
        "page_id", "table_pos", "row_pos",
        F.posexplode("cell_texts").alias("cell_pos", "text"),
    ).select(
        "page_id", "table_pos", "row_pos",
        F.col("cell_pos").cast("int").alias("cell_pos"), "text",
        extract_number("text").alias("number"),
    )


def _table_headers(rows: DataFrame) -> DataFrame:
    """One row per (page, table) with its header array (every table row carries it)."""
    return rows.where(F.col("row_pos") == 0).select("page_id", "table_pos", "table_classes", "header_texts")


def extract_cost_metrics(rows: DataFrame) -> DataFrame:
    """``page_id, country_key, metric, value`` from each page's first qualifying cost table."""
    headers = _table_headers(rows).select(
        "page_id", "table_pos", F.posexplode("header_texts").alias("hpos", "h")
    ).withColumn("h", F.lower("h"))
    metric_of = F.create_map(*[x for k, v in COST_HEADERS.items() for x in (F.lit(k), F.lit(v))])
    per_table = headers.groupBy("page_id", "table_pos").agg(
        F.max(F.when(F.col("h") == COST_KEY_HEADER, F.col("hpos"))).alias("key_pos"),
        F.count_if(F.col("h").isin(list(COST_HEADERS))).alias("metric_headers"),
    )
    chosen = (
        per_table.where(F.col("key_pos").isNotNull() & (F.col("metric_headers") > 0))
        .groupBy("page_id")
        .agg(F.min_by(F.struct("table_pos", "key_pos"), "table_pos").alias("t"))
        .select("page_id", "t.table_pos", "t.key_pos")
    )
    positions = headers.where(F.col("h").isin(list(COST_HEADERS))).select(
        "page_id", "table_pos", "hpos", metric_of[F.col("h")].alias("metric")
    )
    first_rows = (
        rows.join(chosen, ["page_id", "table_pos"], "inner")
        .where(F.size("cell_texts") > F.col("key_pos"))
        .withColumn("country_key", F.lower(F.get(F.col("cell_texts"), F.col("key_pos"))))
        .groupBy("page_id", "table_pos", "country_key")
        .agg(F.min_by("cell_texts", "row_pos").alias("cell_texts"))
    )
    values = (
        first_rows.join(positions, ["page_id", "table_pos"], "inner")
        .withColumn("value", extract_number(cell_at("cell_texts", "hpos")))
        .where(F.col("value").isNotNull())
        .groupBy("page_id", "country_key", "metric")
        .agg(F.max_by("value", "hpos").alias("value"))
    )
    return values.select("page_id", "country_key", "metric", "value")


def _roles(headers):
    """Assign country, score and GDP positions by scanning lower-cased headers left to right."""
    start = F.struct(
        F.lit(None).cast("int").alias("c"), F.lit(None).cast("int").alias("s"),
        F.lit(None).cast("int").alias("g"), F.lit(0).alias("i"),
    )

    def step(acc, h):
        is_c = acc["c"].isNull() & (h.contains("country") | h.contains("nation"))
        is_s = ~is_c & acc["s"].isNull() & h.contains("score")
        is_g = ~is_c & ~is_s & acc["g"].isNull() & h.contains("gdp")
        return F.struct(
            F.when(is_c, acc["i"]).otherwise(acc["c"]).alias("c"),
            F.when(is_s, acc["i"]).otherwise(acc["s"]).alias("s"),
            F.when(is_g, acc["i"]).otherwise(acc["g"]).alias("g"),
            (acc["i"] + 1).alias("i"),
        )

    return F.aggregate(F.transform(headers, lambda h: F.lower(h)), start, step)


def extract_wellbeing_metrics(rows: DataFrame) -> DataFrame:
    """``page_id, country_key, happiness_score, gdp_per_capita`` from wikitable tables."""
    tables = (
        _table_headers(rows)
        .where(F.array_contains("table_classes", "wikitable"))
        .select("page_id", "table_pos", _roles(F.col("header_texts")).alias("r"))
        .select("page_id", "table_pos", F.col("r.c").alias("c"), F.col("r.s").alias("s"),
                F.col("r.g").alias("g"))
        .where(F.col("c").isNotNull() & F.col("s").isNotNull())
    )
    need = F.greatest("c", "s", F.coalesce(F.col("g"), F.lit(-1)))
    winners = (
        rows.join(tables, ["page_id", "table_pos"], "inner")
        .where(F.size("cell_texts") > need)
        .withColumn("country_key", F.lower(F.get(F.col("cell_texts"), F.col("c"))))
        .groupBy("page_id", "table_pos", "country_key")
        .agg(F.min_by(F.struct("cell_texts", "s", "g"), "row_pos").alias("w"))
        .select(
            "page_id", "table_pos", "country_key",
            extract_number(F.get(F.col("w.cell_texts"), F.col("w.s"))).alias("score"),
            extract_number(cell_at(F.col("w.cell_texts"), F.col("w.g"))).alias("gdp"),
        )
    )
    score_table = winners.groupBy("page_id", "country_key").agg(
        F.min(F.when(F.col("score").isNotNull(), F.col("table_pos"))).alias("score_table")
    )
    merged = (
        winners.join(score_table, ["page_id", "country_key"], "inner")
        .groupBy("page_id", "country_key")
        .agg(
            F.min_by(F.col("score"), F.when(F.col("score").isNotNull(), F.col("table_pos"))).alias("happiness_score"),
            F.max_by(
                F.col("gdp"),
                F.when(
                    F.col("gdp").isNotNull()
                    & (F.col("score_table").isNull() | (F.col("table_pos") <= F.col("score_table"))),
                    F.col("table_pos"),
                ),
            ).alias("gdp_per_capita"),
        )
    )
    return merged.where(
        F.col("happiness_score").isNotNull() | F.col("gdp_per_capita").isNotNull()
    ).select("page_id", "country_key", "happiness_score", "gdp_per_capita")


def wellbeing_long(wellbeing: DataFrame) -> DataFrame:
    """Wellbeing rows as ``page_id, country_key, metric, value`` with non-null values."""
    return wellbeing.unpivot(
        ["page_id", "country_key"], WELLBEING_METRICS, "metric", "value"
    ).where(F.col("value").isNotNull())


def successful_pages(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("http_status") == 200) & F.col("html").isNotNull())


def country_metric_history(pages: DataFrame, cost: DataFrame, wellbeing: DataFrame) -> DataFrame:
    """Every extracted metric value of every successful page, with the page's fetch time."""
    ok = successful_pages(pages).select("page_id", "fetched_at")
    long = cost.select("page_id", "country_key", "metric", "value").unionByName(wellbeing_long(wellbeing))
    return long.join(ok, "page_id", "inner").select(
        "page_id", "fetched_at", "country_key", "metric", "value"
    )


def latest_values(history: DataFrame) -> DataFrame:
    """Per (country_key, metric) the row with the greatest fetched_at, then page_id."""
    return (
        history.groupBy("country_key", "metric")
        .agg(F.max_by(F.struct("value", "fetched_at", "page_id"),
                      F.struct("fetched_at", "page_id")).alias("m"))
        .select("country_key", "metric", "m.value", "m.fetched_at", "m.page_id")
    )


def metric_drift(history: DataFrame) -> DataFrame:
    """Per (country_key, metric): its first, last, lowest and highest value, and its largest step.

    Values are ordered by the fetch time of their page, then by ``page_id``, so a page
    that arrived late takes its place.  A metric with one value has no step, and one that
    starts from zero has no relative change.
    """
    keys, at = ["country_key", "metric"], F.struct("fetched_at", "page_id")
    before = F.lag("value").over(Window.partitionBy(*keys).orderBy("fetched_at", "page_id"))
    found = history.withColumn("step", F.abs(F.col("value") - before)).groupBy(*keys).agg(
        F.count("*").alias("snapshots"),
        F.min("fetched_at").alias("first_fetched_at"), F.min_by("value", at).alias("first_value"),
        F.max("fetched_at").alias("last_fetched_at"), F.max_by("value", at).alias("last_value"),
        F.min("value").alias("lowest_value"), F.max("value").alias("highest_value"),
        F.max("step").alias("largest_step"))
    change = F.col("last_value") - F.col("first_value")
    return found.withColumns({
        "change": change, "relative_change": F.try_divide(change, F.nullif("first_value", F.lit(0.0)))}).select(
        *keys, "snapshots", "first_fetched_at", "first_value", "last_fetched_at", "last_value", "change",
        "relative_change", "lowest_value", "highest_value", "largest_step")


def merge_latest(current: DataFrame, incoming: DataFrame) -> DataFrame:
    """Upsert: new keys are inserted, existing keys change only for a newer row.

    Newer means a greater (fetched_at, page_id).  The result does not depend
    on the order or batching of the incoming rows, and re-applying a batch
    changes nothing.
    """
    cols = ["country_key", "metric", "value", "fetched_at", "page_id"]
    return latest_values(current.select(*cols).unionByName(incoming.select(*cols)))


def proxy_metric_values(proxies: DataFrame, pages: DataFrame, cost: DataFrame,
                        wellbeing: DataFrame) -> DataFrame:
    """Per target, its proxy's six metrics from the latest pages that carry them.

    Cost metrics come from the single latest successful page with any cost
    value for the proxy; the wellbeing pair from the latest successful page
    with a wellbeing row for it.  ``proxies`` is one (target, proxy) per target.
    """
    ok = successful_pages(pages).select("page_id", "fetched_at")
    keyed = proxies.withColumn("key", match_key("proxy"))
    keys = keyed.select("key").distinct()

    cost_ok = cost.join(ok, "page_id").join(keys, cost["country_key"] == keys["key"], "inner")
    cost_page = cost_ok.groupBy("key").agg(
        F.max_by("page_id", F.struct("fetched_at", "page_id")).alias("page_id")
    )
    cost_vals = (
        cost_ok.join(cost_page, ["key", "page_id"], "inner")
        .groupBy("key").pivot("metric", COST_METRICS).agg(F.first("value"))
    )
    well_ok = wellbeing.join(ok, "page_id").join(keys, wellbeing["country_key"] == keys["key"], "inner")
    well_vals = well_ok.groupBy("key").agg(
        F.max_by(F.struct(*WELLBEING_METRICS), F.struct("fetched_at", "page_id")).alias("w")
    ).select("key", *[F.col(f"w.{m}").alias(m) for m in WELLBEING_METRICS])
    out = keyed.join(cost_vals, "key", "left").join(well_vals, "key", "left")
    return out.select(
        "target", "proxy",
        *[F.col(m).cast("double").alias(m) for m in COST_METRICS + WELLBEING_METRICS],
    )


def page_extraction_coverage(pages: DataFrame, cost: DataFrame, wellbeing: DataFrame) -> DataFrame:
    """Per stored page: countries and values each extraction rule obtained (zeros when none)."""
    c = cost.groupBy("page_id").agg(
        F.count_distinct("country_key").alias("cost_countries"), F.count("*").alias("cost_values")
    )
    w = wellbeing.groupBy("page_id").agg(
        F.count("*").alias("wellbeing_countries"),
        (F.count("happiness_score") + F.count("gdp_per_capita")).alias("wellbeing_values"),
    )
    out = pages.select("page_id", "url", "fetched_at", "http_status").join(c, "page_id", "left").join(w, "page_id", "left")
    zero = F.lit(0).cast("long")
    return out.select(
        "page_id", "url", "fetched_at", "http_status",
        *[F.coalesce(F.col(n).cast("long"), zero).alias(n)
          for n in ("cost_countries", "cost_values", "wellbeing_countries", "wellbeing_values")],
    )
