"""Mailbox polling jobs: new messages, details, delivered emails and the seen set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from mailscope.operators import mailbox as MB
from mailscope.operators.ingest import mailbox_to_wire
from mailscope.sources import read_table


def _tables(spark: SparkSession, base_dir: str):
    return (read_table(spark, base_dir, "mailbox_listing"), read_table(spark, base_dir, "mailbox_messages"),
            read_table(spark, base_dir, "seen_ids"))


def mailbox_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Fetched message details mapped onto the five wire email fields."""
    messages = read_table(spark, base_dir, "mailbox_messages")
    return mailbox_to_wire(messages.select("id", "fetched_at", "from", "mailbox", "date", "subject", "body"),
                           keep=["id", "fetched_at"])


def unseen_messages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Listed ids that are present, not repeated and not yet delivered."""
    listing, _, seen = _tables(spark, base_dir)
    return MB.unseen(listing, seen)


def message_detail_join(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each unseen id with its fetched detail, or pending."""
    listing, messages, seen = _tables(spark, base_dir)
    return MB.detail_join(MB.unseen(listing, seen), messages)


def mailbox_poll(spark: SparkSession, base_dir: str) -> DataFrame:
    """New wire emails from mailbox listings and fetched details, one per delivered id."""
    listing, messages, seen = _tables(spark, base_dir)
    return MB.deliverable(MB.unseen(listing, seen), messages)


def seen_ids_update(spark: SparkSession, base_dir: str) -> DataFrame:
    """The stored set of delivered ids after a polling run."""
    listing, messages, seen = _tables(spark, base_dir)
    delivered = MB.deliverable(MB.unseen(listing, seen), messages)
    return MB.updated_seen(seen, delivered)


# ---- reference SQL (DuckDB dialect) over the stored tables as views ---------

_UNSEEN_SQL = r"""
ids AS (SELECT l.poll_id, l.mailbox, l.polled_at, m.id
        FROM (SELECT poll_id, mailbox, polled_at, unnest(messages) AS m0 FROM mailbox_listing) l,
             LATERAL (SELECT l.m0.id AS id) m
        WHERE m.id IS NOT NULL AND m.id <> ''),
unseen AS (SELECT * FROM ids WHERE id NOT IN (SELECT id FROM seen_ids)),
firsts AS (SELECT id, arg_min(mailbox, (polled_at, mailbox)) AS mailbox, min(polled_at) AS first_listed_at,
                  count(DISTINCT poll_id) AS listings FROM unseen GROUP BY id),
detail AS (SELECT * FROM mailbox_messages QUALIFY row_number() OVER (PARTITION BY id ORDER BY fetched_at) = 1)
"""

MAILBOX_NORMALIZE_SQL = r"""
SELECT id, fetched_at, "from" AS sender, mailbox AS receiver, date, subject, coalesce(body.text, '') AS body
FROM mailbox_messages
"""

UNSEEN_MESSAGES_SQL = "WITH " + _UNSEEN_SQL + "SELECT id, mailbox, first_listed_at, listings FROM firsts"

MESSAGE_DETAIL_JOIN_SQL = "WITH " + _UNSEEN_SQL + r"""
SELECT f.id, CASE WHEN d.id IS NULL THEN 'pending' ELSE 'fetched' END AS status,
       d."from", d.date, d.subject, d.body.text AS body_text, d.fetched_at
FROM firsts f LEFT JOIN detail d ON f.id = d.id
"""

MAILBOX_POLL_SQL = "WITH " + _UNSEEN_SQL + r"""
SELECT f.id, d."from" AS sender, d.mailbox AS receiver, d.date, d.subject, coalesce(d.body.text, '') AS body
FROM firsts f JOIN detail d ON f.id = d.id
"""

SEEN_IDS_UPDATE_SQL = "WITH " + _UNSEEN_SQL + r"""
SELECT id, false AS added FROM seen_ids
UNION ALL SELECT f.id, true FROM firsts f JOIN detail d ON f.id = d.id
"""
