"""Jobs that warn analysts: first contacts, links that changed, and the evidence behind a verdict."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.functions.text import address_of, url_list
from mailscope.functions.urls import FINDINGS, findings, host, scheme
from mailscope.operators import decode as D
from mailscope.operators import enrich as E
from mailscope.operators import links as L
from mailscope.plans.links import LINK_PARTS_SQL, REDIRECT_WALK_SQL, link_occurrences
from mailscope.plans.topic import DECODED_TOPIC_SQL, topic
from mailscope.session import cut_lineage
from mailscope.sources import read_table


def first_contact_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Sender and receiver addresses whose first email carried a suspicious link.

    Each email is reduced to its addresses and findings before pairs are grouped. The
    earliest one is a minimum, which copies of a record do not change.
    """
    found = F.flatten(F.transform(url_list("body"), findings))
    emails = D.decode_values(topic(spark, base_dir)).where("is_object").select(
        "timestamp", "partition", "offset", "message_id", address_of("sender").alias("sender_address"),
        F.explode(F.array_distinct(F.transform(F.split("receiver", ","), address_of))).alias("receiver_address"),
        F.array_intersect(F.array(*map(F.lit, FINDINGS)), found).alias("findings"))
    contact = F.struct("timestamp", "partition", "offset", "message_id", "findings")
    first = (emails.where((F.col("sender_address") != "") & (F.col("receiver_address") != ""))
             .groupBy("sender_address", "receiver_address").agg(F.min(contact).alias("first")))
    return first.where(F.size("first.findings") > 0).select(
        "sender_address", "receiver_address", "first.partition", "first.offset", "first.timestamp",
        "first.message_id", "first.findings")


def links_changed_after_delivery(spark: SparkSession, base_dir: str) -> DataFrame:
    """URLs that answer differently now than when emails carrying them arrived.

    Arrivals and observations of a URL are put in order hour by hour, and each hour
    starts with the last answer of the hours before it. So a URL that many emails
    carry is spread over many tasks.
    """
    observations = read_table(spark, base_dir, "http_observations")
    answer = F.struct(F.col("status").cast("int").alias("status"), "location", "error")
    arrivals = (link_occurrences(spark, base_dir)
                .select("partition", "offset", F.col("timestamp").alias("at"), F.col("original_url").alias("url")).distinct()
                .groupBy("url", "at").agg(F.count(F.lit(1)).alias("emails")))
    events = arrivals.join(observations.select("url").distinct(), "url", "left_semi").unionByName(
        observations.select("url", F.col("observed_at").alias("at"), answer.alias("answer")), allowMissingColumns=True)
    events = cut_lineage(events.withColumn("hour", F.date_trunc("hour", "at")))

    before = Window.partitionBy("url").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy("url", "hour").agg(F.max_by("answer", F.when(F.col("answer").isNotNull(), F.col("at"))).alias("answer"))
               .select("url", "hour", F.last("answer", ignorenulls=True).over(before).alias("answer")))
    # a carried answer has no time and so comes first; rows of equal time see each other
    so_far = Window.partitionBy("url", "hour").orderBy(F.col("at").asc_nulls_first())
    met = (events.unionByName(carried, allowMissingColumns=True)
           .withColumn("answer", F.last("answer", ignorenulls=True).over(so_far))
           .where("emails IS NOT NULL AND answer IS NOT NULL")
           .groupBy("url", "answer").agg(F.sum("emails").alias("emails"), F.max("at").alias("last_arrival")))
    return (met.join(E.latest_http(observations), "url").where(~F.col("answer").eqNullSafe(answer))
            .groupBy("url", "observed_at", "status", "location", "error")
            .agg(F.sum("emails").alias("emails"), F.max("last_arrival").alias("last_arrival"))
            .select("url", "emails", "last_arrival", "observed_at", "status", "location", "error"))


def verdict_link_evidence(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every stored verdict with what the analysis of the email's links found.

    Links are analysed once for each different body, named by its digest, so that
    mass mailings cost no more than one email and bodies are not shuffled.
    """
    documents = read_table(spark, base_dir, "mail_index").withColumn("digest", F.sha2("body", 256))
    links = L.explode_links(documents, ["digest"]).distinct()
    analyzed = E.analyze_links(links, read_table(spark, base_dir, "http_observations"),
                               read_table(spark, base_dir, "tls_observations"))
    counts = {
        "links": F.lit(True),
        "flagged": F.size("suspicious_elements") > 0,
        "redirected": F.size("redirect_chain") > 0,
        "failed": F.col("error").isNotNull(),
        "untrusted": (scheme("original_url") == "https") & ~F.col("ssl_valid"),
    }
    evidence = analyzed.groupBy("digest").agg(
        *[F.count_if(holds).cast("int").alias(name) for name, holds in counts.items()],
        F.array_sort(F.collect_set(host("final_url"))).alias("final_hosts"))
    return documents.join(evidence, "digest", "left").select(
        "doc_id", "message_id", "prediction", *[F.coalesce(name, F.lit(0)).alias(name) for name in counts],
        F.coalesce("final_hosts", F.array().cast("array<string>")).alias("final_hosts"))


# ---- reference SQL (DuckDB dialect) over the stored tables as views ---------

_ADDRESS_SQL = (r"lower(trim(CASE WHEN regexp_matches({c}, '<[^>]*>') THEN regexp_extract({c}, '<([^>]*)>', 1) "
                r"ELSE {c} END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))")

FIRST_CONTACT_ALERTS_SQL = "WITH " + DECODED_TOPIC_SQL + "," + LINK_PARTS_SQL + r""",
receivers AS (SELECT "partition", "offset", "timestamp", message_id, sender, unnest(string_split(receiver, ',')) AS receiver
              FROM dec WHERE is_object),
pairs AS (SELECT *, """ + _ADDRESS_SQL.format(c="sender") + " AS sender_address, " + _ADDRESS_SQL.format(c="receiver") + r"""
          AS receiver_address FROM receivers),
first AS (SELECT * FROM pairs WHERE sender_address <> '' AND receiver_address <> ''
          QUALIFY row_number() OVER (PARTITION BY sender_address, receiver_address
                                     ORDER BY "timestamp", "partition", "offset") = 1),
found AS (SELECT "partition", "offset", list_distinct(flatten(list(findings))) AS f FROM comp GROUP BY ALL)
SELECT sender_address, receiver_address, "partition", "offset", "timestamp", message_id,
       list_filter(['suspicious_keywords', 'long_path', 'embedded_credentials'], lambda x: list_contains(f, x)) AS findings
FROM first JOIN found USING ("partition", "offset") WHERE len(f) > 0
"""

LINKS_CHANGED_AFTER_DELIVERY_SQL = "WITH " + DECODED_TOPIC_SQL + "," + LINK_PARTS_SQL + r""",
obs AS (SELECT DISTINCT url, observed_at, status, location, error FROM http_observations),
latest AS (SELECT * FROM obs QUALIFY row_number() OVER (PARTITION BY url ORDER BY observed_at DESC) = 1),
emails AS (SELECT DISTINCT "partition", "offset", "timestamp", original_url AS url FROM links),
met AS (SELECT e.url, e."timestamp", o.status, o.location, o.error
        FROM emails e ASOF JOIN obs o ON e.url = o.url AND e."timestamp" >= o.observed_at)
SELECT l.url, count(*) AS emails, max(m."timestamp") AS last_arrival, l.observed_at, l.status, l.location, l.error
FROM met m JOIN latest l ON m.url = l.url
WHERE m.status IS DISTINCT FROM l.status OR m.location IS DISTINCT FROM l.location OR m.error IS DISTINCT FROM l.error
GROUP BY ALL
"""

VERDICT_LINK_EVIDENCE_SQL = r"""
WITH RECURSIVE dec AS (
  SELECT 0 AS "partition", row_number() OVER () AS "offset", indexed_at AS "timestamp", true AS is_object, * FROM mail_index
),""" + LINK_PARTS_SQL + REDIRECT_WALK_SQL + r""",
tls AS (SELECT * FROM tls_observations WHERE port = 443
        QUALIFY row_number() OVER (PARTITION BY host ORDER BY observed_at DESC) = 1),
seen AS (
  SELECT c."offset", c.findings, ch.redirect_chain, ch.error, c.scheme = 'https' AND NOT coalesce(t.handshake_ok, false) AS untrusted,
         lower(regexp_replace(regexp_replace(regexp_replace(regexp_extract(ch.final_url, '^[^:]+://([^/?#]*)', 1),
               '^.*@', ''), ':[0-9]+$', ''), '^\[(.*)\]$', '\1')) AS final_host
  FROM comp c JOIN chains ch USING (original_url) LEFT JOIN tls t ON c.host = t.host)
SELECT d.doc_id, d.message_id, d.prediction, count(s."offset") AS links,
       count(*) FILTER (WHERE len(s.findings) > 0) AS flagged, count(*) FILTER (WHERE len(s.redirect_chain) > 0) AS redirected,
       count(*) FILTER (WHERE s.error IS NOT NULL) AS failed, count(*) FILTER (WHERE s.untrusted) AS untrusted,
       coalesce(list_sort(list(DISTINCT s.final_host) FILTER (WHERE s.final_host IS NOT NULL)), []) AS final_hosts
FROM dec d LEFT JOIN seen s ON d."offset" = s."offset"
GROUP BY d."offset", d.doc_id, d.message_id, d.prediction
"""
