"""Incremental jobs over listing files and pages as they land in a folder.

All of them use Structured Streaming's file source, whose checkpoint
records which files were taken, so a stopped and restarted job neither
skips nor repeats a file.  Landed listing files are Parquet (one per source
file, columns matched by name); day type is tagged from the landed path.

* ``ingest_stream`` appends to the bronze table through the file sink,
  which commits each micro-batch exactly once.
* ``quality_stream`` and ``city_price_stream`` compute per-batch parts in
  ``foreachBatch`` and write them under the batch id, overwriting any
  earlier attempt of the same batch, so a replayed batch is harmless.  The
  parts of all batches are summed after each run.
* ``page_metric_stream`` merges each batch's extracted metric values into
  the current-value table; the merge keeps the newest value per key, so
  late pages and replays leave it unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lodgewise.operators import geocode, page_metrics, profiling
from lodgewise.operators.html_tables import html_table_rows
from lodgewise.schemas import BRONZE_SCHEMA, LISTING_FIELDS
from lodgewise.sources.listing_files import align_listing_columns, day_type_of
from lodgewise.sources.store import TableStore

LANDED_SCHEMA = T.StructType(
    [T.StructField("src_file", T.StringType()), T.StructField("row_index", T.LongType())]
    + [T.StructField(n, t) for n, t in LISTING_FIELDS]
)
PAGE_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()), T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()), T.StructField("http_status", T.IntegerType()),
    T.StructField("html", T.StringType()),
])


def _listing_source(spark: SparkSession, landing: str, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(LANDED_SCHEMA).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.load(landing)


def _run(writer, trigger_once: bool = True) -> None:
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception():
        raise query.exception()


def ingest_stream(spark: SparkSession, landing: str, bronze_path: str, checkpoint: str,
                  max_files: int | None = None) -> None:
    """Take every not yet ingested file in ``landing`` into the bronze table, then stop."""
    rows = _listing_source(spark, landing, max_files)
    bronze = align_listing_columns(rows, ["src_file"]).withColumn(
        "day_type", day_type_of("src_file")
    ).select(*BRONZE_SCHEMA.names)
    _run(bronze.writeStream.format("parquet").option("path", bronze_path)
         .option("checkpointLocation", checkpoint).outputMode("append"))


def quality_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                   max_files: int | None = None) -> None:
    """Bring the per-file quality audit up to date with newly landed files.

    Each batch leaves its rows' groups.  The audit is written anew from all of them at the end, so
    a source file may land in several parts, and repeats across parts are found.
    """
    def groups(batch: DataFrame, batch_id: int) -> None:
        store.write(profiling.row_groups(batch.select(*LANDED_SCHEMA.names)), f"groups/batch_id={batch_id}")

    rows = _listing_source(spark, landing, max_files)
    _run(rows.writeStream.foreachBatch(groups).option("checkpointLocation", checkpoint))
    if store.exists("groups"):
        all_groups = store.read("groups").groupBy(*LANDED_SCHEMA.names).agg(F.sum("k").alias("k"))
        store.write(profiling.quality_of_groups(all_groups), "file_quality")


def read_quality(store: TableStore) -> DataFrame:
    """The audit over all batches so far."""
    return store.read("file_quality")


def city_price_stream(spark: SparkSession, landing: str, places: DataFrame, codes: DataFrame,
                      store: TableStore, checkpoint: str, max_files: int | None = None) -> None:
    """Geocode newly landed rows and bring the average prices per city and day type up to date.

    Each batch leaves its partial aggregates; the result table is their sum,
    written anew at the end, so a run that was stopped is made up for by the next.
    """
    def partials(batch: DataFrame, batch_id: int) -> None:
        rows = align_listing_columns(batch, ["src_file"]).withColumn("day_type", day_type_of("src_file"))
        located = geocode.geocode_points(rows, places, codes)
        geo = geocode.attach_places(rows, located).where(F.col("city").isNotNull())
        part = geo.groupBy("city", "country", "day_type").agg(
            F.count("*").alias("listing_rows"),
            F.sum("realSum").alias("price_sum"), F.count("realSum").alias("price_n"),
        )
        store.write(part, f"partials/batch_id={batch_id}")

    rows = _listing_source(spark, landing, max_files)
    _run(rows.writeStream.foreachBatch(partials).option("checkpointLocation", checkpoint))
    if store.exists("partials"):
        store.write(store.read("partials").groupBy("city", "country", "day_type").agg(
            F.sum("listing_rows").cast("long").alias("listing_rows"),
            F.try_divide(F.sum("price_sum"), F.sum("price_n")).alias("avg_price"),
        ), "city_prices")


def read_city_prices(store: TableStore) -> DataFrame:
    """The running result over all batches so far."""
    return store.read("city_prices")


def page_metric_stream(spark: SparkSession, landing: str, store: TableStore, checkpoint: str,
                       max_files: int | None = 1000) -> None:
    """Extract metrics from newly landed pages and merge them into the current-value table.

    A merge costs about the same for one page as for hundreds, so up to ``max_files`` files share one.
    """
    from lodgewise.plans.jobs import upsert_latest_metrics

    def merge(batch: DataFrame, batch_id: int) -> None:
        rows = html_table_rows(batch).persist()  # both rules read them several times
        cost = page_metrics.extract_cost_metrics(rows)
        wellbeing = page_metrics.extract_wellbeing_metrics(rows)
        history = page_metrics.country_metric_history(batch, cost, wellbeing)
        upsert_latest_metrics(store, "country_metrics", history)
        rows.unpersist()

    reader = spark.readStream.schema(PAGE_SCHEMA).format("parquet")
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    _run(reader.load(f"{landing}/*").writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint))


def read_current_metrics(store: TableStore) -> DataFrame:
    from lodgewise.plans.jobs import live_version

    return store.read(f"country_metrics/v{live_version(store, 'country_metrics')}")
