"""Jobs that write: store rewrites, quarantine routing, polling runs, corpus replay and CSV input."""

import datetime as dt
import os
import tempfile

import pytest
from mailscope.operators import decode as D
from mailscope.operators import mailbox as MB
from mailscope.sources.corpus import read_corpus


def test_quarantine_routing_partitions_records(spark, odd):
    root = tempfile.mkdtemp(prefix="quarantine-")
    topic = spark.read.parquet(f"{odd}/mail_topic.parquet")
    valid = D.route_records(topic, f"{root}/q")
    quarantined = spark.read.parquet(f"{root}/q")
    distinct = topic.dropDuplicates(["partition", "offset"]).count()
    assert valid.count() + quarantined.count() == distinct
    assert valid.join(quarantined, ["partition", "offset"]).count() == 0


def test_poll_run_records_only_delivered(spark, odd):
    root = tempfile.mkdtemp(prefix="poll-")
    listing = spark.read.parquet(f"{odd}/mailbox_listing.parquet")
    messages = spark.read.parquet(f"{odd}/mailbox_messages.parquet")
    spark.read.parquet(f"{odd}/seen_ids.parquet").write.parquet(f"{root}/seen")
    first = MB.run_poll(listing, messages, f"{root}/seen", f"{root}/landing").count()
    again = MB.run_poll(listing, messages, f"{root}/seen", f"{root}/landing").count()
    assert first > 0 and again == 0
    seen = spark.read.parquet(f"{root}/seen")
    assert seen.count() == seen.distinct().count()
    assert spark.read.text(f"{root}/landing").count() == first


def test_csv_corpus_multiline_quotes(spark):
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "corpus.csv")
    # made-up corpus rows for the test: a quoted body with a comma, a line break and doubled quotes
    with open(path, "w", encoding="utf-8") as f:
        f.write('sender,receiver,date,subject,body,label,urls\n')
        f.write('a@x.example,b@x.example,2024-01-01 00:00:00,Hi,"one, two\nthree ""quoted""",1,0\n')
        f.write('c@x.example,,,,plain,0,0\n')
    df = read_corpus(spark, path)
    rows = df.collect()
    assert len(rows) == 2
    assert rows[0]["body"] == 'one, two\nthree "quoted"' and rows[0]["label"] == "1"
    assert df.columns == ["sender", "receiver", "date", "subject", "body", "urls", "label"]
