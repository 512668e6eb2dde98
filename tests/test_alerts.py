"""Alerts, the catalog audit and the purge on small made-up mail."""

import datetime as dt
import json
import tempfile

from mailscope import schemas
from mailscope.operators import decode as D
from mailscope.plans import alerts

START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)


def at(hours: float) -> dt.datetime:
    return START + dt.timedelta(hours=hours)


def topic_rows(spark, emails):
    """Records in order, one for each ``(hours, fields)``; fields given as bytes are landed as they are."""
    return spark.createDataFrame(
        [(0, i, at(h), None, bytearray(v if isinstance(v, bytes) else json.dumps(v).encode())) for i, (h, v) in enumerate(emails)],
        schemas.TOPIC_RECORD)


def test_changed_links_compare_the_answer_at_arrival_with_the_latest(spark):
    base = tempfile.mkdtemp(prefix="changed-links-")
    link = {u: f"http://{u}.example/" for u in "abcd"}
    emails = [(0.5, {"body": link["a"]}), (1, {"body": link["a"] * 1 + " " + link["a"]}), (30, {"body": link["a"]}),
              (50, {"body": link["a"]}), (5, {"body": link["b"]}), (5, {"body": link["c"]}), (5, {"body": link["d"]}), (5, b"[1]")]
    topic = topic_rows(spark, emails)
    topic.union(topic).write.parquet(f"{base}/mail_topic.parquet")
    seen = [(link["a"], at(1), 200, None, None), (link["a"], at(40), 404, None, None), (link["a"], at(49), 200, "x", None),
            (link["b"], at(6), 200, None, None), (link["c"], at(1), 200, None, None), (link["c"], at(9), 200, None, None),
            (link["d"], at(1), None, None, "timeout"), (link["d"], at(2), 500, None, None), (link["d"], at(7), None, None, "timeout")]
    spark.createDataFrame(seen + seen[:2], "url string, observed_at timestamp, status int, location string, error string") \
        .write.parquet(f"{base}/http_observations.parquet")
    got = {r["url"]: r for r in alerts.links_changed_after_delivery(spark, base).collect()}
    assert {u: r["emails"] for u, r in got.items()} == {link["a"]: 2, link["d"]: 1}
    changed = got[link["a"]]
    assert (changed["last_arrival"], changed["observed_at"], changed["location"]) == (
        at(30).replace(tzinfo=None), at(49).replace(tzinfo=None), "x")


def test_first_contact_ignores_case_names_and_later_mail(spark):
    base = tempfile.mkdtemp(prefix="first-contact-")
    bad = "see http://x.example/login and http://me@y.example/"
    emails = [(2, {"sender": "A@x.example", "receiver": "b@x.example", "body": bad}),
              (1, {"sender": "Ann <a@x.example>", "receiver": " B@X.example , c@x.example", "body": "hello"}),
              (3, {"sender": "a@x.example", "receiver": "new <d@x.example>, ,D@x.example", "body": bad, "message_id": "m"}),
              (3, {"sender": None, "receiver": "e@x.example", "body": bad}), (3, {"sender": "a@x.example", "body": bad})]
    topic_rows(spark, emails).write.parquet(f"{base}/mail_topic.parquet")
    rows = alerts.first_contact_alerts(spark, base).collect()
    assert [(r["receiver_address"], r["offset"], r["message_id"], r["findings"]) for r in rows] == [
        ("d@x.example", 2, "m", ["suspicious_keywords", "embedded_credentials"])]


def test_field_usage_counts_types_and_repeated_keys_once(spark):
    topic = topic_rows(spark, [
        (0, {"A": 1, "a": None, "b": "x@y"}), (0, {"a": "@ x @", "b": [1], "c": {"a": 1}}), (0, {"b": True, "c": 1.5}),
        (0, b'{"d": 1, "d": 2}'), (0, b'{"e": 1} x'), (0, b"\xff"), (0, b"{}")])
    rows = {r["field_path"]: tuple(r)[1:] for r in D.field_usage(topic.union(topic)).collect()}
    assert rows == {"A": (1, 0, 0, 1, 0, 0), "a": (2, 1, 1, 0, 0, 0), "b": (3, 0, 1, 0, 2, 1),
                    "c": (2, 0, 0, 1, 1, 0), "d": (1, 0, 0, 1, 0, 0)}
