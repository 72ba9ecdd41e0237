import glob
import os
import shutil

from pyspark.sql import functions as F

from lodgewise.plans import jobs
from lodgewise.plans.project import INPUT_TABLES


def test_new_listing_rows_reach_counts_and_reports(spark, data_dir, scratch):
    for table in INPUT_TABLES:
        source, target = f"{data_dir}/sf0.001/{table}.parquet", f"{scratch}/in/{table}.parquet"
        os.makedirs(target)
        for file in glob.glob(f"{source}/*.parquet") if os.path.isdir(source) else [source]:
            shutil.copyfile(file, f"{target}/{os.path.basename(file)}")
    folder = f"{scratch}/in"

    def counted():
        by_country = jobs.country_value_counts(spark, folder)
        listings = jobs.price_by_city_day_type(spark, folder)
        return [df.agg(F.sum([c for c, kind in df.dtypes if kind == "bigint"][0])).first()[0] for df in (by_country, listings)]

    before = counted()
    more = spark.read.parquet(f"{folder}/listing_rows.parquet").withColumn("lat", F.col("lat") + 0.001)
    more.coalesce(1).write.parquet(f"{scratch}/more")
    shutil.copyfile(glob.glob(f"{scratch}/more/*.parquet")[0], f"{folder}/listing_rows.parquet/more.parquet")
    assert counted() == [2 * n for n in before]
