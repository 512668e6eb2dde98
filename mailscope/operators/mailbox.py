"""Mailbox polling as table operations: listings, fetched details, seen ids."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.operators.ingest import mailbox_to_wire
from mailscope.session import cut_lineage
from mailscope.sources.tables import read_if_written


def listed_ids(listing: DataFrame) -> DataFrame:
    """One row per (listing, listed id); null and empty ids dropped."""
    return (listing.select("poll_id", "mailbox", "polled_at", F.explode("messages").alias("m"))
            .select("poll_id", "mailbox", "polled_at", F.col("m.id").alias("id"))
            .where(F.col("id").isNotNull() & (F.col("id") != "")))


def unseen(listing: DataFrame, seen: DataFrame) -> DataFrame:
    """Distinct listed ids not yet delivered, with first listing time, listing count and mailbox.

    The seen set is removed with a left anti join before any detail is looked
    up; adaptive execution broadcasts it when its runtime size is small.
    """
    ids = listed_ids(listing).join(seen.select("id"), "id", "left_anti")
    per_listing = ids.dropDuplicates(["id", "poll_id"])
    return (per_listing.groupBy("id")
            .agg(F.min(F.struct("polled_at", "mailbox")).alias("first"),
                 F.count(F.lit(1)).alias("listings"))
            .select("id", F.col("first.mailbox").alias("mailbox"),
                    F.col("first.polled_at").alias("first_listed_at"), "listings"))


def earliest_details(messages: DataFrame) -> DataFrame:
    """One detail row per id: the earliest fetch."""
    return (messages.groupBy("id")
            .agg(F.min_by(F.struct(*[F.col(c) for c in messages.columns if c != "id"]), "fetched_at").alias("d"))
            .select("id", "d.*"))


def detail_join(unseen_ids: DataFrame, messages: DataFrame) -> DataFrame:
    """Each unseen id with its earliest fetched detail, or ``pending`` without one."""
    details = earliest_details(messages)
    return (unseen_ids.select("id").join(details, "id", "left")
            .select("id",
                    F.when(F.col("fetched_at").isNotNull(), "fetched").otherwise("pending").alias("status"),
                    "from", "date", "subject", F.col("body.text").alias("body_text"), "fetched_at"))


def deliverable(unseen_ids: DataFrame, messages: DataFrame) -> DataFrame:
    """Wire emails for unseen ids that have a fetched detail, one per id."""
    details = earliest_details(messages)
    return mailbox_to_wire(unseen_ids.select("id").join(details, "id"), keep=["id"])


def updated_seen(seen: DataFrame, delivered_ids: DataFrame) -> DataFrame:
    """The stored seen set after a run: old ids (``added`` false) plus delivered ones."""
    old = seen.select("id", F.lit(False).alias("added"))
    new = delivered_ids.select("id").join(seen.select("id"), "id", "left_anti").distinct() \
        .select("id", F.lit(True).alias("added"))
    return old.unionByName(new)


def run_poll(listing: DataFrame, messages: DataFrame, seen_dir: str, landing_dir: str) -> DataFrame:
    """One polling run: deliver new emails to the ingest landing, then record their ids.

    Delivered emails are written as JSON lines first; only after that write
    succeeds are their ids appended to the seen table, so a failed run leaves
    them unseen for the next one. Ids listed without a fetched detail stay
    unseen. Returns the delivered emails.
    """
    spark = listing.sparkSession
    seen = read_if_written(spark, seen_dir)
    if seen is None:
        seen = spark.createDataFrame([], "id string")
    delivered = cut_lineage(deliverable(unseen(listing, seen), messages))
    delivered.select(F.to_json(F.struct("sender", "receiver", "date", "subject", "body")).alias("value")) \
        .write.mode("append").text(landing_dir)
    delivered.select("id").write.mode("append").parquet(seen_dir)
    return delivered
