import os

from pyspark.sql import functions as F

from lodgewise.sources.listing_files import (
    day_type_of, read_listing_csvs, read_master_csv, write_listing_csv,
)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_csvs_align_by_header_name(spark, scratch):
    _write(f"{scratch}/it/roma_weekdays.csv", ",realSum,room_type,lat,lng\n0,10.5,Private room,41.9,12.5\n1,NA,Shared room,,\n")
    _write(f"{scratch}/it/roma_Weekdays.csv", ",lng,lat,realSum\n0,12.4,41.8,20.0\n")
    _write(f"{scratch}/es/other.csv", ",room_type,realSum\n0,Entire home/apt,30.0\n")
    df = read_listing_csvs(spark, f"{scratch}/*/*.csv").withColumn("day_type", day_type_of("src_file"))
    got = sorted((r.src_file.split("/")[-1], r.row_index, r.realSum, r.room_type, r.lat, r.lng, r.day_type)
                 for r in df.collect())
    assert got == [
        ("other.csv", 0, 30.0, "Entire home/apt", None, None, "weekend"),
        ("roma_Weekdays.csv", 0, 20.0, None, 41.8, 12.4, "weekend"),
        ("roma_weekdays.csv", 0, 10.5, "Private room", 41.9, 12.5, "weekday"),
        ("roma_weekdays.csv", 1, None, "Shared room", None, None, "weekday"),
    ]


def test_master_csv_round_trip_keeps_text_and_doubles(spark, scratch):
    from lodgewise.schemas import SILVER_SCHEMA

    row = {f.name: None for f in SILVER_SCHEMA.fields}
    row.update(realSum=0.1 + 0.2, room_type=' Private "room" ', city="Zürich, Altstadt", country="Ça",
               lat=47.376887, lng=8.541694, day_type="weekday", host_is_superhost=True, multi=1)
    df = spark.createDataFrame([tuple(row[f.name] for f in SILVER_SCHEMA.fields)] * 2, SILVER_SCHEMA)
    write_listing_csv(df, f"{scratch}/out")
    back = read_master_csv(spark, f"{scratch}/out")
    assert sorted(back.collect()) == sorted(df.collect())
