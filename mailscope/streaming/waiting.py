"""Streams whose results are final only after a waiting time: answers to links, and stays in a mailbox.

Both keep what still waits as state and forget it once the watermark has passed. A
finite replay ends before its last results are final; these are then computed from the
stored rows that still wait, with the same expressions as in the stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope import schemas
from mailscope.operators import decode as D
from mailscope.operators import links as L
from mailscope.operators.enrich import NOT_OBSERVED
from mailscope.sources.tables import read_if_written
from mailscope.streaming import io
from mailscope.streaming import jobs as J

OCCURRENCE = ["partition", "offset", "position"]
ANSWER_COLUMNS = [*OCCURRENCE, "message_id", "original_url", "observed_at", "status", "location", "error"]


def link_arrivals(topic: DataFrame) -> DataFrame:
    """Link occurrences with ``timestamp``, the time their record arrived. Copies of a record are still in it."""
    return L.explode_links(D.decode_values(topic), ["partition", "offset", "timestamp", "message_id"])


def first_answers(links: DataFrame, observations: DataFrame, wait: str) -> DataFrame:
    """The first observation of each link within ``wait`` of its arrival; batch and stream alike.

    Grouping by occurrence also drops copies, so the stream needs no state for them.
    """
    in_time = (F.col("original_url") == F.col("url")) & (F.col("observed_at") >= F.col("timestamp")) & (
        F.col("observed_at") <= F.col("timestamp") + F.expr(f"INTERVAL {wait}"))
    answer = F.struct("observed_at", "status", "location", "error")
    first = (links.join(observations.select("url", "observed_at", "status", "location", "error"), in_time, "left")
             .groupBy("timestamp", *OCCURRENCE, "message_id", "original_url").agg(F.min(answer).alias("answer")))
    return first.select(*OCCURRENCE, "message_id", "original_url", "answer.observed_at", "answer.status", "answer.location",
                        F.when(F.col("answer.observed_at").isNull(), NOT_OBSERVED).otherwise(F.col("answer.error")).alias("error"))


def run_link_answers(spark: SparkSession, topic_source: str, http_source: str, out_dir: str, wait: str = "72 hours",
                     late: str = "12 hours", max_files_per_trigger: int | None = None) -> DataFrame:
    """Report each link once: with its first answer, or as not observed when its waiting time is over.

    ``late`` is how far records may arrive behind newer ones.
    """
    table = f"{out_dir}/answers"
    links = link_arrivals(io.topic_stream(spark, topic_source, max_files_per_trigger=max_files_per_trigger).withWatermark("timestamp", late))
    observations = io.table_stream(spark, http_source, schemas.HTTP_OBSERVATION, max_files_per_trigger).withWatermark("observed_at", late)
    io.drain(io.start_table_sink(first_answers(links, observations, wait), table, f"{out_dir}/checkpoint"))
    reported = read_if_written(spark, table)
    waiting = link_arrivals(spark.read.schema(schemas.TOPIC_RECORD).parquet(topic_source))
    if reported is not None:
        waiting = waiting.join(reported.select(*OCCURRENCE), OCCURRENCE, "left_anti")
    rest = first_answers(waiting, spark.read.schema(schemas.HTTP_OBSERVATION).parquet(http_source), wait)
    return rest if reported is None else reported.select(*ANSWER_COLUMNS).unionByName(rest)


def stays(listings: DataFrame, gap: str) -> DataFrame:
    """Unbroken runs of listings of each message, each at most ``gap`` after the one before; batch and stream alike."""
    listed = (listings.select("mailbox", "polled_at", F.explode(F.array_distinct("messages.id")).alias("id"))
              .where("id <> ''"))
    return (listed.groupBy(F.session_window("polled_at", gap), "mailbox", "id")
            .agg(F.min("polled_at").alias("first_listed_at"), F.max("polled_at").alias("last_listed_at"), F.count("*").alias("listings"))
            .select("mailbox", "id", "first_listed_at", "last_listed_at", "listings"))


def run_stays(spark: SparkSession, source: str, out_dir: str, gap: str = "24 hours", late: str = "1 hour",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """Report each stay of a message in a mailbox once it is over, and forget the message."""
    table = f"{out_dir}/stays"
    listings = io.table_stream(spark, source, schemas.MAILBOX_LISTING, max_files_per_trigger).withWatermark("polled_at", late)
    io.drain(io.start_table_sink(stays(listings, gap), table, f"{out_dir}/checkpoint"))
    reported = read_if_written(spark, table)
    stored = stays(spark.read.schema(schemas.MAILBOX_LISTING).parquet(source), gap)
    if reported is None:
        return stored
    return reported.unionByName(stored.join(reported, ["mailbox", "id", "first_listed_at"], "left_anti"))
