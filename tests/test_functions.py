from pyspark.sql import functions as F

from lodgewise.functions.columns import extract_number, flag_is_one, pearson_from_moments, strip_text


def test_first_number_in_text(spark):
    cases = [
        ("65.1%", 65.1), ("-5", 5.0), ("-5.5", -5.5), ("1,234.5", 1.0), (".5", 0.5),
        ("1e3", 1.0), ("[12] 6.3", 12.0), ("n/a", None), ("", None), ("—", None), (None, None),
        ("٣٤", None), ("+2.25 pts", 2.25),
    ]
    df = spark.createDataFrame(cases, "text string, expected double")
    got = df.select("expected", extract_number("text").alias("n")).collect()
    for row in got:
        assert row["n"] == row["expected"]


def test_strip_unicode_space(spark):
    df = spark.createDataFrame([("  Italy\n\t",), (None,), ("  a b ",)], "t string")
    assert [r[0] for r in df.select(strip_text("t")).collect()] == ["Italy", "", "a b"]


def test_flag_is_one(spark):
    df = spark.createDataFrame([(1,), (0,), (2,), (None,)], "f int")
    assert [r[0] for r in df.select(flag_is_one("f")).collect()] == [True, False, False, False]


def test_pearson_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(3, 6.0, 6.0, 12.0, 12.0, 14.0)], "n int, sx double, sy double, sxy double, sxx double, syy double")
    row = df.select(pearson_from_moments("n", "sx", "sy", "sxy", "sxx", "syy").alias("r")).first()
    assert row["r"] is None
