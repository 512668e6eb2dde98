"""Index jobs: JSON round trip, retention laws and ordered subject requests."""

import datetime as dt

import pytest

from pyspark.sql import functions as F

from mailscope import schemas
from mailscope.operators import privacy as PV
from mailscope.plans import index
from tests.oracle import spark_rows


def test_json_roundtrip_restores_rows(spark, odd):
    encoded = index.json_encode_roundtrip(spark, odd)
    assert encoded.where(F.col("key").isNotNull()).count() == 0
    parsed = index.decode_json(encoded.select("value"), schemas.MAIL_INDEX)
    original = spark.read.parquet(f"{odd}/mail_index.parquet")
    assert spark_rows(parsed) == spark_rows(original.select(*parsed.columns))


def test_retention_laws(spark, odd):
    once = index.retention_apply(spark, odd)
    assert once.where(F.col("anonymized") & ~F.col("content_cleared")).count() == 0
    docs = spark.read.parquet(f"{odd}/mail_index.parquet")
    twice = PV.retention(PV.retention(docs, "2024-07-01T00:00:00Z").drop("content_cleared", "anonymized"),
                         "2024-07-01T00:00:00Z").select(*once.columns)
    assert spark_rows(twice) == spark_rows(once)


def test_pseudonyms_stable_per_address(spark):
    # made-up addresses for the test
    df = spark.createDataFrame([("Ann <ANN@x.example>",), ("  ann@x.example ",), ("ann@x.example",), (None,)], "s string")
    got = [r[0] for r in df.select(PV.pseudonym("s", "k")).collect()]
    assert got[0] == got[1] == got[2] and got[3] is None and len(got[0]) == 64


def test_subject_requests_apply_in_order(spark):
    t = dt.datetime(2024, 1, 1)
    # made-up index rows and requests for the test
    docs = spark.createDataFrame([
        ("d1", "A <a@x.example>", "r@x.example"),
        ("d2", "b@x.example", "a@x.example"),
        ("d3", "c@x.example", "z@x.example"),
        ("d4", "e@x.example", "q@x.example"),
        ("d5", "f@x.example", "Q <Q@x.example>"),
    ], "doc_id string, sender string, receiver string")
    reqs = spark.createDataFrame([
        (1, t, " A@X.example ", "Correct ", "b@x.example"),     # a -> b
        (2, t + dt.timedelta(days=1), "b@x.example", "erase", None),  # erases b, including former a
        (3, t + dt.timedelta(days=2), "c@x.example", "correct", "c2@x.example"),
        (4, t + dt.timedelta(days=3), "c2@x.example", "correct", "c3@x.example"),
        (5, t - dt.timedelta(days=1), "e@x.example", "erase", None),
        (6, t, "e@x.example", "export", None),
        (7, t + dt.timedelta(days=5), "q@x.example", "erase", None),
        (8, t + dt.timedelta(days=4), "q@x.example", "correct", "q2@x.example"),
    ], "request_id long, received_at timestamp, address string, kind string, replacement string")
    got = {r["doc_id"]: r for r in PV.apply_subject_requests(docs, reqs).collect()}
    assert set(got) == {"d3", "d5"}
    assert got["d3"]["sender"] == "c3@x.example" and got["d3"]["corrected"]
    assert got["d5"]["receiver"] == "q2@x.example" and got["d5"]["corrected"]


def test_access_export_roles(spark):
    docs = spark.createDataFrame([
        ("d1", "m1", None, "a@x.example", "A <a@x.example>", "s", 1.0),
        ("d2", "m2", None, "b@x.example", "a@x.example", "s", 0.0),
        ("d3", "m3", None, "b@x.example", "c@x.example", "s", 0.0),
    ], "doc_id string, message_id string, date timestamp, sender string, receiver string, subject string, prediction double")
    reqs = spark.createDataFrame([(1, dt.datetime(2024, 1, 1), " A@x.EXAMPLE", "ACCESS", None),
                                  (2, dt.datetime(2024, 1, 1), "nobody@x.example", "access", None)],
                                 "request_id long, received_at timestamp, address string, kind string, replacement string")
    got = {(r["request_id"], r["doc_id"]): r["role"] for r in PV.access_export(docs, reqs).collect()}
    assert got == {(1, "d1"): "both", (1, "d2"): "receiver"}


def test_rows_of_many_access_requests_are_not_shuffled(spark, capsys):
    """Made-up requests that all name the sender of every email: no step follows the join that multiplies the rows."""
    docs = spark.range(20).selectExpr("cast(id as string) doc_id", "'m' message_id", "timestamp'2024-01-01' date", "'a@x.example' sender",
                                      "'b@x.example' receiver", "'s' subject", "1.0D prediction")
    reqs = spark.range(30).selectExpr("id request_id", "timestamp'2024-01-01' received_at", "'a@x.example' address", "'access' kind",
                                      "cast(null as string) replacement")
    found = PV.access_export(docs, reqs)
    assert found.count() == 600
    found.explain()
    plan = capsys.readouterr().out
    assert "Join" in plan and "Exchange hash" not in plan[:plan.index("Join")] and "Aggregate" not in plan[:plan.index("Join")]


def test_masking_keeps_shape(spark):
    # made-up address for the test
    df = spark.createDataFrame([("Ann <Ann.B2@x.example>",), (None,)], "s string")
    got = [r[0] for r in PV.pseudonymize(df, ["s"], method="mask").collect()]
    assert got == ["xxx.xn@x.xxxxxxx", None]


def test_retention_clears_derived_content(spark):
    df = spark.createDataFrame(
        [("d1", dt.datetime(2023, 12, 1), dt.datetime(2023, 12, 1), "s", "b", ["http://a.example"], "a", "b")],
        "doc_id string, date timestamp, indexed_at timestamp, subject string, body string, "
        "url_list array<string>, sender string, receiver string")
    row = PV.retention(df, "2024-07-01T00:00:00Z").first()
    assert row["url_list"] is None and row["body"] is None and row["sender"] is None


def _addr(v):
    import re as _re
    if v is None or (isinstance(v, float) and v != v):
        return None
    m = _re.search(r"<([^>]*)>", v)
    return (m.group(1) if m else v).strip().lower()


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_subject_requests_match_sequential_application(spark, request, folder):
    import pandas as pd

    base = request.getfixturevalue(folder)
    docs = pd.read_parquet(f"{base}/mail_index.parquet")
    reqs = pd.read_parquet(f"{base}/subject_requests.parquet").sort_values(["received_at", "request_id"])
    state = {r.doc_id: [r.sender, r.receiver, False] for r in docs.itertuples(index=False)}
    for q in reqs.itertuples(index=False):
        kind = (q.kind or "").strip().lower()
        if kind not in ("erase", "correct") or q.address is None:
            continue
        target = q.address.strip().lower()
        for doc_id in list(state):
            s, r, corrected = state[doc_id]
            if kind == "erase":
                if _addr(s) == target or _addr(r) == target:
                    del state[doc_id]
            else:
                if _addr(s) == target:
                    s, corrected = q.replacement, True
                if _addr(r) == target:
                    r, corrected = q.replacement, True
                state[doc_id] = [s, r, corrected]
    got = {r["doc_id"]: [r["sender"], r["receiver"], r["corrected"]]
           for r in index.subject_request_apply(spark, base).collect()}
    assert got == state
