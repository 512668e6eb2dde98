"""Whose data the stores held at a point in time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.text import address_of
from mailscope.operators.decode import decode_topic
from mailscope.plans.index import _ADDRESS_SQL
from mailscope.plans.topic import DECODED_TOPIC_SQL, topic
from mailscope.sources import read_table

STORES = ["raw_emails", "documents", "mailbox_messages"]


def people(items: DataFrame, key: list[str], store: str) -> DataFrame:
    """Each address and stored item once, for items with a ``sender`` and a comma-separated ``receiver``."""
    named = F.concat(F.array("sender"), F.coalesce(F.split("receiver", ","), F.array().cast("array<string>")))
    return (items.select(F.struct(*key).alias("item"), F.explode(named).alias("name"))
            .select(address_of("name").alias("address"), "item").where(F.col("address").contains("@")).distinct()
            .groupBy("address").agg(F.count("*").alias("items")).withColumn("store", F.lit(store)))


def breach_report(spark: SparkSession, base_dir: str, at: str = "2024-06-01T00:00:00Z") -> DataFrame:
    """Every address that items stored up to ``at`` name, with the number of these items in each store."""
    moment = F.lit(at).cast("timestamp")
    raw = decode_topic(topic(spark, base_dir).where(F.col("timestamp") <= moment)).where("is_object")
    documents = read_table(spark, base_dir, "mail_index").where(F.col("indexed_at") <= moment)
    fetched = read_table(spark, base_dir, "mailbox_messages").where(F.col("fetched_at") <= moment).select(
        "id", F.col("from").alias("sender"), F.col("mailbox").alias("receiver"))
    found = (people(raw, ["partition", "offset"], "raw_emails").unionByName(people(documents, ["doc_id"], "documents"))
             .unionByName(people(fetched, ["id"], "mailbox_messages")))
    return found.groupBy("address").agg(*[
        F.coalesce(F.sum(F.when(F.col("store") == store, F.col("items"))), F.lit(0)).alias(store) for store in STORES])


# ---- reference SQL (DuckDB dialect) over the stored tables as views ---------

BREACH_REPORT_SQL = "WITH " + DECODED_TOPIC_SQL + r""",
t AS (SELECT DISTINCT "partition", "offset" FROM mail_topic WHERE "timestamp" <= TIMESTAMPTZ '2024-06-01 00:00:00+00'),
items AS (
  SELECT 'r' AS store, d."partition" || '/' || d."offset" AS item, sender, receiver FROM dec d JOIN t USING ("partition", "offset") WHERE is_object
  UNION ALL SELECT 'd', doc_id, sender, receiver FROM mail_index WHERE indexed_at <= TIMESTAMPTZ '2024-06-01 00:00:00+00'
  UNION ALL SELECT 'm', id, "from", mailbox FROM mailbox_messages WHERE fetched_at <= TIMESTAMPTZ '2024-06-01 00:00:00+00'),
names AS (SELECT store, item, sender AS name FROM items UNION ALL SELECT store, item, unnest(string_split(receiver, ',')) FROM items),
people AS (SELECT DISTINCT store, item, """ + _ADDRESS_SQL.format(c="name") + r""" AS address FROM names)
SELECT address, count(*) FILTER (WHERE store = 'r') AS raw_emails, count(*) FILTER (WHERE store = 'd') AS documents,
       count(*) FILTER (WHERE store = 'm') AS mailbox_messages
FROM people WHERE contains(address, '@') GROUP BY address
"""
