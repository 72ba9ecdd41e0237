"""CSV files as other tools write them, made up for the tests."""

import csv
import random

import pytest

from lodgewise.plans import jobs
from lodgewise.schemas import BRONZE_SCHEMA, LISTING_COLUMNS
from lodgewise.sources.csv_files import NULL_WORDS
from lodgewise.sources.listing_files import read_listing_csvs

TEXTS = ["Zürich, Altstadt", 'the "big" one', "two\nlines", " edge ", "back\\slash", "'", "NAN", "none", ",", '"', "x\n\n,y", "\ttab"]


def write_csv(path, header, rows, **style):
    path.parent.mkdir(parents=True, exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as file:
        csv.writer(file, **{"lineterminator": "\n", **style}).writerows([header, *rows])


def test_every_field_reads_back_under_its_own_header(spark, tmp_path):
    rng = random.Random(1)
    wanted = []
    for i in range(6):
        columns = ["", *LISTING_COLUMNS, "unknown, \"new\""]
        rng.shuffle(columns)
        if i == 2:
            columns.remove("bedrooms")
        rows = []
        for n in range(8):
            row = {"": n, "room_type": rng.choice(TEXTS), "realSum": rng.random() * 10 ** rng.randrange(-9, 9),
                   "room_shared": rng.choice([True, False]), "multi": n, "bedrooms": 3, "lat": -0.1 - n}
            rows.append(row)
            wanted.append((f"it/f{i} a+b%2F.csv", n, row["room_type"], row["realSum"], row["room_shared"], n,
                           None if i == 2 else 3, row["lat"], None))
        # Other tools write whole numbers of a column with gaps as 3.0, and may quote everything.
        write_csv(tmp_path / "weekday-folder" / "it" / f"f{i} a+b%2F.csv", columns,
                  [["3.0" if c == "bedrooms" else row.get(c, "") for c in columns] for row in rows],
                  quoting=csv.QUOTE_ALL if i % 2 else csv.QUOTE_MINIMAL, lineterminator="\r\n" if i == 5 else "\n")
    found = read_listing_csvs(spark, str(tmp_path / "weekday-folder")).select(
        "src_file", "row_index", "room_type", "realSum", "room_shared", "multi", "bedrooms", "lat", "dist")
    assert sorted(map(tuple, found.collect())) == sorted(wanted)
    bronze = jobs.ingest_listing_csvs(spark, str(tmp_path / "weekday-folder"), str(tmp_path / "bronze"))
    assert bronze.columns == BRONZE_SCHEMA.names
    assert [tuple(r) for r in bronze.groupBy("day_type").count().collect()] == [("weekend", 48)]


@pytest.mark.parametrize("quoting", [csv.QUOTE_ALL, csv.QUOTE_MINIMAL])
def test_null_words_are_null_in_every_column(spark, tmp_path, quoting):
    columns = ["room_type", "realSum", "room_shared", "multi"]
    write_csv(tmp_path / "in" / "a.csv", columns, [[word] * 4 for word in NULL_WORDS] + [["x", "oops", "maybe", "1.5"]],
              quoting=quoting)
    found = read_listing_csvs(spark, str(tmp_path / "in")).select(*columns)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(
        [(None,) * 4] * len(NULL_WORDS) + [("x", None, None, None)], key=str)


def test_headers_without_records_give_no_rows(spark, tmp_path):
    write_csv(tmp_path / "in" / "a.csv", ["", "room_type"], [])
    assert read_listing_csvs(spark, str(tmp_path / "in")).count() == 0


def test_metric_files_under_published_headers(spark, tmp_path):
    write_csv(tmp_path / "cost.csv", ["Rank", "Rent Index", "Country", "Groceries Index", "Cost of Living Index",
                                      "Restaurant Price Index", "Extra"],
              [[1, 20.5, "Peru", "NA", 40, 10, "z"], [2, 1, "Chile", 2, 3, 4, ""], [3, 9, " Peru", 9, 9, 9, ""], [4, 5, "", 5, 5, 5, ""]])
    write_csv(tmp_path / "wellbeing.csv", ["Economy (GDP per Capita)", "Country", "Happiness Score"],
              [["nan", "Peru", 5.5], [1.25, "Peru", 6], [2, "peru", 7], [3, "", 8]])
    found = jobs.ingest_metric_csvs(spark, str(tmp_path / "cost.csv"), str(tmp_path / "wellbeing.csv"), str(tmp_path / "out"))
    assert sorted(map(tuple, found.collect()), key=str) == sorted([
        ("Peru", 40.0, 20.5, None, 10.0, 5.5, None), ("Peru", 40.0, 20.5, None, 10.0, 6.0, 1.25)], key=str)
