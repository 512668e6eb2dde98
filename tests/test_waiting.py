"""Results that are final after a waiting time: the cut into batches doesn't matter, and edges are exact."""

import datetime as dt
from mailscope.streaming import waiting as W
from tests.oracle import spark_rows


def landed(spark, base, name, order, folder, parts=4):
    """A stored table as several files in time order, as a stream would find them."""
    rows = spark.read.parquet(f"{base}/{name}.parquet")
    times = sorted(r[0] for r in rows.select(order).collect())
    bounds = [None, *(times[len(times) * i // parts] for i in range(1, parts)), None]
    for low, high in zip(bounds, bounds[1:]):
        part = rows
        if low is not None:
            part = part.where(part[order] >= low)
        if high is not None:
            part = part.where(part[order] < high)
        part.coalesce(1).write.mode("append").parquet(f"{folder}/{name}")
    return f"{folder}/{name}"


def test_a_stay_ends_right_after_its_gap(spark):
    start, day = dt.datetime(2024, 1, 1), dt.timedelta(days=1)
    times = [start, start + day, start + 2 * day + dt.timedelta(microseconds=1)]
    rows = [(i, "box@home.example", at, [("a",), ("a",), (None,), ("",)]) for i, at in enumerate(times)]
    listings = spark.createDataFrame(rows, "poll_id long, mailbox string, polled_at timestamp, messages array<struct<id: string>>")
    assert [r[2:] for r in spark_rows(W.stays(listings, "24 hours"))] == [
        ("2024-01-01T00:00:00", "2024-01-02T00:00:00", 2), ("2024-01-03T00:00:00.000001", "2024-01-03T00:00:00.000001", 1)]
