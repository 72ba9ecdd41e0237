import datetime as dt
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgewise.operators.page_metrics import latest_values, merge_latest
from lodgewise.plans.jobs import live_version, upsert_latest_metrics
from lodgewise.sources.store import TableStore

HISTORY = "country_key string, metric string, value double, fetched_at timestamp, page_id long"


def test_merge_latest_ignores_order_and_replays(spark):
    t = dt.datetime
    rows = [
        ("italy", "rent_index", 1.0, t(2024, 1, 1), 10),
        ("italy", "rent_index", 2.0, t(2024, 3, 1), 11),
        ("italy", "rent_index", 3.0, t(2024, 3, 1), 12),  # same time, larger page id wins
        ("italy", "rent_index", 9.0, t(2024, 2, 1), 13),  # arrives late, older fetch
        ("peru", "happiness_score", 5.5, t(2024, 1, 5), 10),
    ]
    empty = spark.createDataFrame([], HISTORY)
    forward = empty
    for r in rows:
        forward = merge_latest(forward, spark.createDataFrame([r], HISTORY))
    backward = empty
    for r in reversed(rows + rows[:2]):
        backward = merge_latest(backward, spark.createDataFrame([r], HISTORY))
    expected = {("italy", "rent_index"): (3.0, 12), ("peru", "happiness_score"): (5.5, 10)}
    for table in (forward, backward, latest_values(spark.createDataFrame(rows, HISTORY))):
        got = {(r.country_key, r.metric): (r.value, r.page_id) for r in table.collect()}
        assert got == expected


def test_a_stopped_merge_loses_nothing(spark, scratch, monkeypatch):
    store, when = TableStore(spark, scratch), dt.datetime(2024, 1, 1)
    first, second, third = (
        spark.createDataFrame([(name, "rent_index", 1.0, when, i)], HISTORY) for i, name in enumerate("abc"))
    upsert_latest_metrics(store, "metrics", first)
    write = store.write

    def stops_before_the_version(df, name, *rest):
        if name == "metrics_version":
            raise KeyboardInterrupt
        return write(df, name, *rest)

    monkeypatch.setattr(store, "write", stops_before_the_version)
    with pytest.raises(KeyboardInterrupt):
        upsert_latest_metrics(store, "metrics", second)
    assert live_version(store, "metrics") == 1
    monkeypatch.undo()
    upsert_latest_metrics(store, "metrics", second)
    found = upsert_latest_metrics(store, "metrics", third)
    assert sorted(r.country_key for r in found.collect()) == ["a", "b", "c"]
