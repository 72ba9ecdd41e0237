"""Connected components of a link table, without gathering it anywhere."""

from __future__ import annotations

import gc
import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgewise.sources.store import new_scratch, shared_root


def saved(df: DataFrame) -> DataFrame:
    """The rows written to the shared checkpoint folder and read from there from now on."""
    shared_root(df.sparkSession)
    release(df.sparkSession)
    return df.checkpoint()


def written(df: DataFrame) -> DataFrame:
    """The rows written to the shared folder as Parquet and read from there; no shuffle files of theirs stay.

    For large tables: the columns are packed, and later steps read only those they use.  ``saved``
    keeps a table's shuffle files until Python lets go of it, often a step later.
    """
    spark = df.sparkSession
    path = new_scratch(spark, "rows")
    release(spark)
    df.write.parquet(path)
    release(spark)
    return spark.read.schema(df.schema).parquet(path)


def release(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of tables that nothing refers to any more.

    Spark does so only when its driver collects garbage, which a long chain of
    small jobs rarely causes, so files would pile up on the executors' disks.
    Those of the latest job only go with a second collection, once the first has been followed up.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()
    time.sleep(0.1)
    spark.sparkContext._jvm.System.gc()


def components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``: the least node it is joined to.

    Alternates two steps until nothing changes: each node hands its larger
    neighbours to its least neighbour, then its smaller ones.  Every step is a
    grouped minimum and a join, so a node with very many links is spread by
    partial aggregation and by splitting skewed joins.  Nulls and links of a
    node to itself are ignored.
    """
    edges = saved(_downward(links.select("a", "b")))
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
        larger = _downward(
            both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a")
        edges = saved(_downward(
            smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
            .unionByName(least.select("a", F.col("least").alias("b")))))
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()))


def _downward(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    return links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
