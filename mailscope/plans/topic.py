"""Jobs over the raw ingest topic as landed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.functions.dates import utc_date
from mailscope.functions.text import address_of
from mailscope.operators import decode as D
from mailscope.operators.privacy import mail_to_delete
from mailscope.sources import read_table


def topic(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mail_topic")


def raw_decode(spark: SparkSession, base_dir: str) -> DataFrame:
    """Raw records parsed into typed email columns, one row per distinct record."""
    return D.decode_topic(topic(spark, base_dir)).select(
        "partition", "offset", "is_object", "message_id", "sender", "receiver",
        "date", "subject", "body", "urls", "label")


def fill_defaults(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded records with the scoring defaults applied and a numeric label."""
    return D.fill_defaults(D.decode_topic(topic(spark, base_dir))).select(
        "partition", "offset", "message_id", "sender", "receiver", "subject", "body", "urls", "label")


def raw_quarantine(spark: SparkSession, base_dir: str) -> DataFrame:
    """Records that cannot be processed as emails, with the reason."""
    _, quarantined = D.split_quarantine(topic(spark, base_dir))
    return quarantined


def raw_quality_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-day quality counts of a landing, before processing."""
    return D.quality_counts(topic(spark, base_dir))


def content_digest(cols: list[str]):
    """SHA-256 of the fields serialized as one JSON object (null fields omitted).

    Equal contents, nulls included, give equal digests; grouping by the digest
    shuffles 32 bytes per row instead of whole message bodies.
    """
    return F.unhex(F.sha2(F.to_json(F.struct(*[F.col(c) for c in cols])), 256))


def replay_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Email contents that reached the topic more than once under different ids.

    Records are grouped by a digest of their five content fields, computed
    before copies of a record are dropped, so bodies are never shuffled. Every
    aggregate has a map-side partial step and the earliest record is picked with
    ``min`` over a struct, so a content shared by many records is never gathered
    into one task.
    """
    content = content_digest(["sender", "receiver", "date_text", "subject", "body"])
    records = D.distinct_records(
        D.decode_values(topic(spark, base_dir)).where("is_object")
        .select("partition", "offset", "timestamp", "message_id", content.alias("content")))
    groups = (records.groupBy("content")
              .agg(F.count(F.lit(1)).alias("records"),
                   F.count_distinct("message_id").alias("message_ids"),
                   F.max(F.col("message_id").isNull().cast("int")).alias("has_null_id"),
                   F.min("timestamp").alias("first_seen"),
                   F.max("timestamp").alias("last_seen"),
                   F.min(F.struct("timestamp", "partition", "offset")).alias("first")))
    id_values = F.col("message_ids") + F.col("has_null_id")
    return (groups.where((F.col("records") >= 2) & (id_values >= 2))
            .select(F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"),
                    "records", "message_ids", "first_seen", "last_seen"))


def topic_catalog_audit(spark: SparkSession, base_dir: str, dataset: str = "email.raw") -> DataFrame:
    """Fields that the topic's emails really have, beside what the field catalog says of them.

    Shows fields the catalog lacks, changed types, and addresses in fields not tagged as personal.
    """
    catalog = (read_table(spark, base_dir, "field_tags").where(F.col("dataset") == dataset)
               .groupBy("field_path").agg(F.min("field_type").alias("field_type"),
                                          F.bool_or(F.array_contains("tags", "pii")).alias("tagged")))
    usage = D.field_usage(topic(spark, base_dir))
    counts = [F.coalesce(name, F.lit(0)).alias(name) for name in usage.columns[1:]]
    return (usage.join(catalog.withColumn("listed", F.lit(True)), "field_path", "full")
            .select("field_path", F.coalesce("listed", F.lit(False)).alias("listed"), "field_type",
                    F.coalesce("tagged", F.lit(False)).alias("tagged"), *counts))


def raw_mail_purge(spark: SparkSession, base_dir: str, as_of: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """Original emails to delete from the topic and the mailbox store, with the reason.

    ``privacy.purge_stores`` carries the deletions out.
    """
    return mail_to_delete(D.decode_values(topic(spark, base_dir)), read_table(spark, base_dir, "mailbox_messages"),
                          read_table(spark, base_dir, "subject_requests"), as_of)


def approx_distinct_senders(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per day, exact record count and a HyperLogLog++ estimate of distinct senders.

    The sketch is merged across partitions, so the estimate costs one small
    aggregation buffer per day instead of a shuffle of all addresses.
    """
    decoded = D.decode_topic(topic(spark, base_dir)).where(F.col("is_object") & F.col("sender").isNotNull())
    return (decoded.groupBy(utc_date("timestamp").alias("day"))
            .agg(F.count(F.lit(1)).alias("records"),
                 F.approx_count_distinct(address_of("sender"), rsd=0.01).alias("senders")))


# ---- reference SQL (DuckDB dialect) over the stored tables as views ---------

# White space trimmed from date texts: ASCII white space and the no-break space.
_SPACE_SQL = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13) || chr(160)"

# A date text (already trimmed, written <T>) read as an instant: ISO-8601 (no
# zone means UTC) or mail-header form with optional weekday and trailing
# comment; anything else is null.
_HEADER_SQL = r"regexp_replace(regexp_replace(<T>, '^[A-Za-z]+,[ \t]*', ''), '[ \t]*\([^()]*\)$', '')"
DATE_TEXT_SQL = (
    r"(CASE WHEN regexp_matches(<T>, '^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}"
    r"(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$') "
    r"THEN try_cast(<T> || CASE WHEN regexp_matches(<T>, '(Z|[+-][0-9]{2}:?[0-9]{2})$') THEN '' ELSE 'Z' END "
    r"AS TIMESTAMPTZ) "
    r"WHEN regexp_matches(" + _HEADER_SQL + r", '^[0-9]{1,2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:"
    r"[0-9]{2} [+-][0-9]{4}$') "
    r"THEN try_strptime(" + _HEADER_SQL + r", '%d %b %Y %H:%M:%S %z') END)")


def date_text_sql(text: str) -> str:
    """``DATE_TEXT_SQL`` applied to a SQL expression, trimmed of white space first."""
    return DATE_TEXT_SQL.replace("<T>", f"trim({text}, {_SPACE_SQL})")


def json_date_sql(doc: str) -> str:
    """The date key of a JSON record: text parsed as above, a number as epoch seconds."""
    return (f"(CASE WHEN json_type({doc}, '$.date') = 'VARCHAR' THEN "
            + date_text_sql(f"json_extract_string({doc}, '$.date')")
            + f" WHEN json_type({doc}, '$.date') IN ('UBIGINT', 'BIGINT', 'DOUBLE') "
            f"AND CAST(json_extract({doc}, '$.date') AS DOUBLE) BETWEEN -62135596800 AND 253402300799 "
            f"THEN to_timestamp(CAST(json_extract({doc}, '$.date') AS DOUBLE)) END)")


# Distinct topic records decoded to the email fields; shared by the link SQL.
DECODED_TOPIC_SQL = r"""
rec AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM mail_topic),
txt AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS t FROM rec),
obj AS (SELECT *, coalesce(try(json_type(t)) = 'OBJECT', false) AS is_object FROM txt),
dec AS (
  SELECT "partition", "offset", "timestamp", is_object,
         CASE WHEN is_object THEN json_extract_string(t, '$.message_id') END AS message_id,
         CASE WHEN is_object THEN json_extract_string(t, '$.sender') END AS sender,
         CASE WHEN is_object THEN json_extract_string(t, '$.receiver') END AS receiver,
         CASE WHEN is_object THEN """ + json_date_sql("t") + r""" END AS date,
         CASE WHEN is_object THEN json_extract_string(t, '$.subject') END AS subject,
         CASE WHEN is_object THEN json_extract_string(t, '$.body') END AS body,
         CASE WHEN is_object THEN json_extract_string(t, '$.urls') END AS urls,
         CASE WHEN is_object THEN json_extract_string(t, '$.label') END AS label
  FROM obj)
"""

RAW_DECODE_SQL = "WITH " + DECODED_TOPIC_SQL + r"""
SELECT "partition", "offset", is_object, message_id, sender, receiver, date, subject, body, urls, label FROM dec
"""

RAW_QUALITY_COUNTS_SQL = r"""
WITH r AS (SELECT "partition", "offset", min("timestamp") AS ts, count(*) AS copies, any_value(value) AS value
           FROM mail_topic GROUP BY 1, 2),
txt AS (SELECT *, try(decode(value)) AS t FROM r),
obj AS (SELECT *, coalesce(try(json_type(t)) = 'OBJECT', false) AS is_object FROM txt),
d AS (SELECT CAST(ts AT TIME ZONE 'UTC' AS DATE) AS day, copies, is_object,
             CASE WHEN is_object THEN json_extract_string(t, '$.message_id') END AS mid,
             CASE WHEN is_object THEN """ + json_date_sql("t") + r""" END AS date,
             CASE WHEN is_object THEN json_extract_string(t, '$.label') END AS label
      FROM obj)
SELECT day, sum(copies) AS rows, count(*) AS records, sum(copies) - count(*) AS landed_twice,
       count(*) FILTER (WHERE NOT is_object) AS not_object,
       count(*) FILTER (WHERE is_object AND coalesce(length(mid), 0) = 0) AS no_message_id,
       count(*) FILTER (WHERE is_object AND date IS NULL) AS bad_date,
       count(*) FILTER (WHERE is_object AND label IN ('0', '1')) AS labelled
FROM d GROUP BY day
"""

RAW_QUARANTINE_SQL = r"""
WITH rec AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM mail_topic),
txt AS (SELECT *, try(decode(value)) AS t FROM rec),
chk AS (SELECT *, coalesce(try(json_type(t)) = 'OBJECT', false) AS is_object,
               try(json_extract_string(t, '$.message_id')) AS mid FROM txt)
SELECT "partition", "offset", "timestamp",
       CASE WHEN NOT is_object THEN 'not_json_object' ELSE 'missing_message_id' END AS reason
FROM chk
WHERE NOT is_object OR coalesce(length(mid), 0) = 0
"""

FILL_DEFAULTS_SQL = "WITH " + DECODED_TOPIC_SQL + r"""
SELECT "partition", "offset", message_id, coalesce(sender, 'unknown') AS sender, receiver,
       coalesce(subject, '') AS subject, coalesce(body, '') AS body, coalesce(urls, '0') AS urls,
       try_cast(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS label
FROM dec
"""

REPLAY_GROUPS_SQL = r"""
WITH rec AS (SELECT DISTINCT "partition", "offset", "timestamp", value FROM mail_topic),
txt AS (SELECT "partition", "offset", "timestamp", try(decode(value)) AS t FROM rec),
obj AS (SELECT * FROM txt WHERE coalesce(try(json_type(t)) = 'OBJECT', false)),
c AS (SELECT "partition", "offset", "timestamp",
             json_extract_string(t, '$.message_id') AS message_id,
             json_extract_string(t, '$.sender') AS sender, json_extract_string(t, '$.receiver') AS receiver,
             CASE WHEN json_type(t, '$.date') = 'VARCHAR' THEN json_extract_string(t, '$.date')
                  WHEN json_type(t, '$.date') = 'NULL' THEN NULL
                  ELSE CAST(json_extract(t, '$.date') AS VARCHAR) END AS date_text,
             json_extract_string(t, '$.subject') AS subject, json_extract_string(t, '$.body') AS body
      FROM obj),
g AS (SELECT count(*) AS records, count(DISTINCT message_id) AS message_ids,
             count(DISTINCT message_id) + max(CASE WHEN message_id IS NULL THEN 1 ELSE 0 END) AS id_values,
             min("timestamp") AS first_seen, max("timestamp") AS last_seen,
             arg_min("partition", ("timestamp", "partition", "offset")) AS first_partition,
             arg_min("offset", ("timestamp", "partition", "offset")) AS first_offset
      FROM c GROUP BY sender, receiver, date_text, subject, body)
SELECT first_partition, first_offset, records, message_ids, first_seen, last_seen
FROM g WHERE records >= 2 AND id_values >= 2
"""

TOPIC_CATALOG_AUDIT_SQL = "WITH " + DECODED_TOPIC_SQL + r""",
keys AS (SELECT "partition", "offset", t, unnest(json_keys(t)) AS name FROM obj WHERE is_object),
vals AS (SELECT DISTINCT "partition", "offset", name, json_extract(t, '$."' || name || '"') AS v FROM keys),
k AS (SELECT name, coalesce(json_type(v), 'NULL') AS kind, v ->> '$' AS s FROM vals),
u AS (SELECT name, count(*) AS present, count(*) FILTER (WHERE kind = 'NULL') AS nulls,
             count(*) FILTER (WHERE kind = 'VARCHAR') AS strings,
             count(*) FILTER (WHERE kind IN ('UBIGINT', 'BIGINT', 'DOUBLE', 'HUGEINT')) AS numbers,
             count(*) FILTER (WHERE kind IN ('BOOLEAN', 'ARRAY', 'OBJECT')) AS others,
             count(*) FILTER (WHERE kind = 'VARCHAR' AND regexp_matches(s, '[A-Za-z0-9]@[A-Za-z0-9]')) AS addresses
      FROM k GROUP BY name),
c AS (SELECT DISTINCT field_path, field_type, list_contains(tags, 'pii') AS tagged FROM field_tags WHERE dataset = 'email.raw')
SELECT coalesce(name, field_path) AS field_path, field_path IS NOT NULL AS listed, field_type,
       coalesce(tagged, false) AS tagged, coalesce(present, 0) AS present, coalesce(nulls, 0) AS nulls,
       coalesce(strings, 0) AS strings, coalesce(numbers, 0) AS numbers, coalesce(others, 0) AS others,
       coalesce(addresses, 0) AS addresses
FROM u FULL JOIN c ON name = field_path
"""

RAW_MAIL_PURGE_SQL = "WITH " + DECODED_TOPIC_SQL + r""",
people AS (
  SELECT 'mail_topic' AS store, "partition" || '-' || "offset" AS record, "timestamp" AS seen,
         unnest(list_append(coalesce(string_split(receiver, ','), []), sender)) AS p FROM dec
  UNION ALL SELECT 'mailbox_messages', id, fetched_at, unnest(["from", mailbox]) FROM mailbox_messages
  UNION ALL SELECT 'request', NULL, received_at, address FROM subject_requests
  WHERE lower(trim(kind, ' ' || chr(9) || chr(10))) = 'erase' AND received_at <= TIMESTAMPTZ '2024-07-01 00:00:00+00'),
addr AS (SELECT *, lower(trim(CASE WHEN regexp_matches(p, '<[^>]*>') THEN regexp_extract(p, '<([^>]*)>', 1) ELSE p END,
                              ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS address FROM people),
r AS (SELECT store, record, min(seen) AS seen,
             coalesce(bool_or(address IN (SELECT address FROM addr WHERE store = 'request' AND address <> '')), false) AS erase
      FROM addr WHERE store <> 'request' GROUP BY store, record)
SELECT store, record, CASE WHEN erase THEN 'erase' ELSE 'expired' END AS reason
FROM r WHERE erase OR seen < TIMESTAMPTZ '2024-06-01 00:00:00+00'
"""
