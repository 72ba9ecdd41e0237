import datetime as dt

from lodgewise.plans.jobs import live_version
from lodgewise.sources.store import TableStore
from lodgewise.streaming.listing_stream import PAGE_SCHEMA, page_metric_stream, read_current_metrics


def _land(spark, landing, page_id, day, rent):
    html = f"<table><tr><th>Country</th><th>Rent Index</th></tr><tr><td>Peru</td><td>{rent}</td></tr></table>"
    page = (page_id, "https://example.org/rent", dt.datetime(2024, 1, day), 200, html)
    spark.createDataFrame([page], PAGE_SCHEMA).coalesce(1).write.parquet(f"{landing}/page-{page_id}")


def test_pages_that_wait_together_share_a_merge(spark, scratch):
    landing, store = f"{scratch}/landing", TableStore(spark, f"{scratch}/out")
    for page_id, day, rent in ((1, 5, 10.0), (2, 7, 30.0), (3, 6, 20.0)):
        _land(spark, landing, page_id, day, rent)
    page_metric_stream(spark, landing, store, f"{scratch}/checkpoint")
    assert live_version(store, "country_metrics") == 1
    _land(spark, landing, 4, 1, 40.0)  # fetched before the others
    for _ in range(2):  # the second run finds nothing new
        page_metric_stream(spark, landing, store, f"{scratch}/checkpoint")
    assert live_version(store, "country_metrics") == 2
    assert [(r.country_key, r.metric, r.value, r.page_id) for r in read_current_metrics(store).collect()] == [
        ("peru", "rent_index", 30.0, 2)]
