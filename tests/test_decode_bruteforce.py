"""Decoding, dates, tokens and ids checked against plain Python over the stored tables."""

import datetime as dt
import json
import re
from email.utils import parsedate_to_datetime

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mailscope.operators.vectorize import english_stop_words
from mailscope.plans import corpus, topic

ISO = re.compile(r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:?\d{2})?$")
HEADER = re.compile(r"^(?:[A-Za-z]+,[ \t]*)?(\d{1,2} [A-Za-z]{3} \d{4} \d{2}:\d{2}:\d{2} [+-]\d{4})(?:[ \t]*\([^()]*\))?$")
MONTHS = {m: i + 1 for i, m in enumerate("jan feb mar apr may jun jul aug sep oct nov dec".split())}


def parse_text(text):
    if text is None:
        return None
    t = text.strip()
    if ISO.match(t):
        s = t.replace(" ", "T", 1)
        if not re.search(r"(Z|[+-]\d{2}:?\d{2})$", s):
            s += "+00:00"
        s = s.replace("Z", "+00:00")
        if re.search(r"[+-]\d{4}$", s):
            s = s[:-2] + ":" + s[-2:]
        try:
            v = dt.datetime.fromisoformat(s)
        except ValueError:
            return None
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    m = HEADER.match(t)
    if m:
        d, mon, y, hms, z = m.group(1).split(" ")
        if mon.lower() not in MONTHS:
            return None
        try:
            v = parsedate_to_datetime(f"{d} {mon} {y} {hms} {z}")
        except (TypeError, ValueError):
            return None
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return None


def python_decode(value: bytes):
    try:
        obj = json.loads(value.decode("utf-8")) if value is not None else None
    except (UnicodeDecodeError, ValueError):
        obj = None
    if not isinstance(obj, dict):
        return dict(is_object=False, date=None, **{k: None for k in
                    ["message_id", "sender", "receiver", "subject", "body", "urls", "label"]})

    def text(k):
        v = obj.get(k)
        if v is None:
            return None
        return v if isinstance(v, str) else json.dumps(v)

    d = obj.get("date")
    if isinstance(d, (int, float)) and not isinstance(d, bool):
        try:
            date = dt.datetime(1970, 1, 1) + dt.timedelta(seconds=d) if abs(d) < 2.5e11 else None
        except OverflowError:
            date = None
    else:
        date = parse_text(d) if isinstance(d, str) else None
    return dict(is_object=True, date=date, **{k: text(k) for k in
                ["message_id", "sender", "receiver", "subject", "body", "urls", "label"]})


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_raw_decode_matches_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    raw = pd.read_parquet(f"{base}/mail_topic.parquet").drop_duplicates(["partition", "offset"])
    want = {(r.partition, r.offset): python_decode(r.value) for r in raw.itertuples(index=False)}
    got = topic.raw_decode(spark, base).collect()
    assert len(got) == len(want)
    for row in got:
        w = want[(row["partition"], row["offset"])]
        for k, v in w.items():
            g = row[k]
            if k == "date" and g is not None and v is not None:
                assert abs((g - v).total_seconds()) < 1e-6, (row["partition"], row["offset"])
            else:
                assert g == v, (k, row["partition"], row["offset"], g, v)


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_date_normalize_matches_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    for row in corpus.date_normalize(spark, base).collect():
        v = parse_text(row["date"])
        assert row["normalized"] == (v.strftime("%Y-%m-%dT%H:%M:%SZ") if v else None), row["date"]


def test_text_tokens_match_python(spark, medium):
    stops = {w.lower() for w in english_stop_words()}
    for row in corpus.text_tokens(spark, medium).collect():
        parts = re.split(r"[ \t\n\x0b\f\r]", row["subject"].lower())
        while parts and parts[-1] == "" and len(parts) > 1:
            parts.pop()
        if parts == [""] and row["subject"] != "":
            parts = []
        assert row["tokens"] == parts, row["subject"]
        assert row["kept"] == [t for t in parts if t.lower() not in stops]


def test_message_ids_are_stable_and_distinct(spark, odd):
    a = corpus.assign_message_id(spark, odd)
    b = corpus.assign_message_id(spark, odd)
    assert a.select("message_id").distinct().count() == a.count()
    joined = a.join(b.withColumnRenamed("message_id", "other"),
                    [a[c].eqNullSafe(b[c]) for c in ["sender", "receiver", "date", "subject", "body"]])
    assert joined.where(F.col("message_id") != F.col("other")).count() == 0 and joined.count() == a.count()
    total = a.agg(F.sum("copies")).first()[0]
    assert total == spark.read.parquet(f"{odd}/labelled_mail.parquet").count()
