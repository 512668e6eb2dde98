"""Link extraction and per-link heuristics."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailscope.functions import urls as U
from mailscope.functions.text import address_of, url_list


def explode_links(emails: DataFrame, keep: list[str]) -> DataFrame:
    """One row per link occurrence in ``body``, with its 0-based ``position``.

    An email without links gives no row; repeats in one body are separate rows.
    """
    return emails.select(*keep, F.posexplode(url_list("body")).alias("position", "original_url"))


def with_components(links: DataFrame, url_col: str = "original_url") -> DataFrame:
    u = F.col(url_col)
    return links.withColumns({
        "scheme": U.scheme(u),
        "authority": U.authority(u),
        "host": U.host(u),
        "port": U.port(u),
        "path": U.path(u),
    })


def with_findings(links: DataFrame, url_col: str = "original_url", name: str = "findings") -> DataFrame:
    return links.withColumn(name, U.findings(url_col))


def flagged_links(links: DataFrame) -> DataFrame:
    """Link occurrences with at least one finding."""
    return with_findings(links).where(F.size("findings") > 0)


def host_summary(links: DataFrame) -> DataFrame:
    """Per host: occurrences, emails, distinct URLs, flagged occurrences, first and last seen.

    Each count is an aggregate with a map-side partial step, so a host that
    holds a large share of all links is pre-aggregated before the shuffle.
    """
    per_url = (with_findings(links)
               .groupBy("host", "original_url")
               .agg(F.count(F.lit(1)).alias("links"),
                    F.count_if(F.size("findings") > 0).alias("flagged"),
                    F.min("timestamp").alias("first_seen"),
                    F.max("timestamp").alias("last_seen")))
    totals = (per_url.groupBy("host")
              .agg(F.sum("links").alias("links"),
                   F.count(F.lit(1)).alias("distinct_urls"),
                   F.sum("flagged").alias("flagged"),
                   F.min("first_seen").alias("first_seen"),
                   F.max("last_seen").alias("last_seen")))
    reach = (links.select("host", "partition", "offset").distinct()
             .groupBy("host").agg(F.count(F.lit(1)).alias("emails")))
    return (totals.join(reach, "host")
            .select("host", "links", "emails", "distinct_urls", "flagged", "first_seen", "last_seen"))


def sender_risk(decoded: DataFrame) -> DataFrame:
    """Per sender address: emails, emails with links and emails with a flagged link.

    ``decoded`` may still hold copies of a record: each record is first reduced
    to its key, address and two flags, and copies are dropped on those small
    rows before the per-address aggregation.
    """
    per_email = decoded.where(F.col("is_object") & F.col("sender").isNotNull()).select(
        "partition", "offset",
        address_of("sender").alias("address"),
        url_list("body").alias("urls"))
    per_email = per_email.select(
        "partition", "offset", "address",
        (F.size("urls") > 0).alias("has_link"),
        F.exists("urls", lambda u: F.size(U.findings(u)) > 0).alias("has_flag")).distinct()
    return (per_email.groupBy("address")
            .agg(F.count(F.lit(1)).alias("emails"),
                 F.count_if("has_link").alias("with_links"),
                 F.count_if("has_flag").alias("flagged"))
            .withColumn("flagged_share", F.col("flagged") / F.col("emails")))
