"""Written tables leave no shuffle files behind."""

import time

from pyspark.sql import functions as F

from lodgewise.llm.components import release, written


def shuffle_files(spark):
    files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
    return {name for name in files.mkString("\n").split("\n") if "shuffle_" in name}


def test_a_written_table_gives_up_its_shuffle_files(spark):
    release(spark)
    before = shuffle_files(spark)
    rows = written(spark.range(1000).groupBy((F.col("id") % 7).alias("rest")).count())
    until = time.monotonic() + 20
    while shuffle_files(spark) - before and time.monotonic() < until:
        time.sleep(0.2)
    assert not shuffle_files(spark) - before
    assert rows.count() == 7
