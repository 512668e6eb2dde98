"""Searches of the stored index for what is known from phishing emails."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.text import url_list
from mailscope.functions.urls import host
from mailscope.operators import text_search as S
from mailscope.plans.corpus import corpus, usable
from mailscope.plans.index import index, search
from mailscope.session import job_folder
from mailscope.streaming.jobs import index_documents, switch_days


def phishing_hosts(labelled_mail: DataFrame) -> DataFrame:
    """Hosts that labelled phishing emails link to and legitimate ones do not."""
    linked = usable(labelled_mail).select("class", F.explode(url_list("body")).alias("url")).select("class", host("url").alias("host"))
    return linked.where("host <> ''").groupBy("host").agg(F.min("class").alias("least")).where("least = 1").select("host")


def searchable_index(spark: SparkSession, base_dir: str) -> str:
    """Store the documents of ``mail_index`` with a search index; returns the folder."""
    table = job_folder(spark, "searchable")
    switch_days(index_documents(index(spark, base_dir)), table, "all", None)
    S.refresh(spark, table)
    return table


def known_host_hunt(spark: SparkSession, base_dir: str, table: str | None = None) -> DataFrame:
    """Stored emails that mention a host known from phishing emails, in a link or not.

    ``table`` is a stored index; without it, one is made from ``mail_index``.
    """
    found = S.hunt(spark, table or searchable_index(spark, base_dir), phishing_hosts(corpus(spark, base_dir)))
    return found.select("doc_id", "host", "message_id", "date", "prediction", "in_subject", "in_body")


def indexed_search(spark: SparkSession, table: str, terms: list[str], verdict: float | None, start: str, end: str, k: int) -> DataFrame:
    """``email_search`` over a stored index, reading only files that can hold all terms."""
    documents = S.documents_with(spark, table, terms)
    if documents is None:
        raise FileNotFoundError(f"no stored index in {table}")
    return search(documents, terms, verdict, start, end, k)


# ---- reference SQL (DuckDB dialect) over the stored tables as views ---------

KNOWN_HOST_HUNT_SQL = r"""
WITH l AS (SELECT try_cast(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS class,
                  unnest(regexp_extract_all(body, 'https?://[^ \t\n\x0B\f\r<>''"]+')) AS url FROM labelled_mail),
h AS (SELECT class, lower(regexp_replace(regexp_replace(regexp_replace(regexp_extract(url, '^[^:]+://([^/?#]*)', 1),
             '^.*@', ''), ':[0-9]+$', ''), '^\[(.*)\]$', '\1')) AS host FROM l WHERE class IN (0, 1)),
known AS (SELECT host, '(^|[^a-z0-9.-])' || regexp_escape(host) || '($|[^a-z0-9.-]|\.($|[^a-z0-9-]))' AS whole
          FROM h WHERE host <> '' GROUP BY host HAVING min(class) = 1),
m AS (SELECT doc_id, host, message_id, date, prediction,
             contains(lower(subject), host) AND regexp_matches(lower(subject), whole) AS in_subject,
             contains(lower(body), host) AND regexp_matches(lower(body), whole) AS in_body
      FROM mail_index JOIN known ON contains(lower(subject), host) OR contains(lower(body), host))
SELECT * FROM m WHERE in_subject OR in_body
"""
