import pandas as pd
from pyspark.sql import functions as F

from lodgewise.operators import profiling


def test_duplicates_count_repeats_after_the_first(spark):
    same = [(0, 1.0, "a")] * 3
    assert profiling.duplicate_count(spark.createDataFrame(same, "row_index long, x double, t string")).first()[0] == 2
    moved = [(0, 1.0, "a"), (1, 1.0, "a"), (2, 1.0, "a")]
    assert profiling.duplicate_count(spark.createDataFrame(moved, "row_index long, x double, t string")).first()[0] == 0
    with_nulls = [(0, None, None), (0, None, None)]
    assert profiling.duplicate_count(spark.createDataFrame(with_nulls, "row_index long, x double, t string")).first()[0] == 1


def test_describe_matches_pandas(spark):
    rows = [(1.0, 3, "b", True), (2.0, None, "a", False), (float("nan"), 7, "a", True),
            (10.0, 1, "b", None), (4.0, 2, None, True)]
    df = spark.createDataFrame(rows, "x double, n int, t string, f boolean")
    got = {(r.column_name, r.statistic): (r.num_value, r.text_value) for r in profiling.describe_all(df).collect()}
    pdf = pd.DataFrame(rows, columns=["x", "n", "t", "f"])
    for col in ("x", "n"):
        want = pdf[col].astype("float64").describe()
        for stat in ("count", "mean", "std", "min", "25%", "50%", "75%", "max"):
            assert abs(got[(col, stat)][0] - want[stat]) < 1e-9, (col, stat)
    # Text: 'a' and 'b' tie on frequency; the smaller value is the top.
    assert got[("t", "count")][0] == 4 and got[("t", "unique")][0] == 2
    assert got[("t", "top")][1] == "a" and got[("t", "freq")][0] == 2
    assert got[("f", "top")][1] == "true" and got[("f", "freq")][0] == 3


def test_null_counts_treat_nan_as_missing(spark):
    df = spark.createDataFrame([(float("nan"), None), (1.0, "x")], "x double, t string")
    assert {r.column_name: r.null_count for r in profiling.null_counts(df).collect()} == {"x": 1, "t": 1}


def test_tail_rows_in_ascending_order(spark):
    df = spark.range(20).select(F.col("id").alias("k"))
    assert [r.k for r in profiling.tail_rows(df, ["k"], 3).collect()] == [17, 18, 19]
    assert [r.k for r in profiling.head_rows(df, ["k"], 2).collect()] == [0, 1]
