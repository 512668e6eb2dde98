"""Jobs over the stored prediction index: investigation, trends, metrics, privacy."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope import schemas
from mailscope.functions.dates import utc_date
from mailscope.functions.text import address_of, strip_space, url_list
from mailscope.functions.urls import host
from mailscope.operators import metrics as M
from mailscope.operators import privacy as PV
from mailscope.sources import read_table

PREDICTIONS_DATASET = "email.predictions"
JSON_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX", "ignoreNullFields": "true"}


def index(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "mail_index")


def phishing_score(df: DataFrame) -> DataFrame:
    """Adds ``score``: the stored probability of phishing (second element)."""
    return df.withColumn("score", F.try_element_at("probability", F.lit(2)))


def threat_trend(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per UTC day: stored emails, phishing verdicts and the phishing rate."""
    docs = index(spark, base_dir).where(F.col("date").isNotNull())
    return (docs.groupBy(utc_date("date").alias("day"))
            .agg(F.count(F.lit(1)).alias("emails"), F.count_if(F.col("prediction") == 1.0).alias("phishing"))
            .withColumn("rate", F.col("phishing") / F.col("emails")))


def search(docs: DataFrame, terms: list[str], verdict: float | None, start: str, end: str, k: int) -> DataFrame:
    """Documents holding every term (case-insensitive substring of subject or body),
    with the verdict and a date in [start, end), newest first, top ``k`` ranked."""
    cond = (F.col("date") >= F.lit(start).cast("timestamp")) & (F.col("date") < F.lit(end).cast("timestamp"))
    if verdict is not None:
        cond = cond & (F.col("prediction") == F.lit(float(verdict)))
    subject, body = F.lower(F.coalesce("subject", F.lit(""))), F.lower(F.coalesce("body", F.lit("")))
    for term in terms:
        t = F.lower(F.lit(term))
        cond = cond & (subject.contains(t) | body.contains(t))
    order = [F.desc("date"), F.asc_nulls_last("message_id"), F.asc("doc_id")]
    top = docs.where(cond).orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).alias("rank"),
                      "doc_id", "message_id", "date", "sender", "subject", "prediction")


def email_search(spark: SparkSession, base_dir: str, terms=("account", "verify"), verdict: float | None = 1.0,
                 start: str = "2024-03-01T00:00:00Z", end: str = "2024-04-01T00:00:00Z", k: int = 50) -> DataFrame:
    """An analyst's search of the index by words, verdict and time range."""
    return search(index(spark, base_dir), list(terms), verdict, start, end, k)


def top_senders(spark: SparkSession, base_dir: str, k: int = 20) -> DataFrame:
    """The sender addresses with the most stored emails, with their phishing counts."""
    counts = (index(spark, base_dir).groupBy(address_of("sender").alias("address"))
              .agg(F.count(F.lit(1)).alias("emails"), F.count_if(F.col("prediction") == 1.0).alias("phishing")))
    order = [F.desc("emails"), F.asc("address")]
    return counts.orderBy(*order).limit(k).select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "address", "emails", "phishing")


def approx_score_quantiles(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model version: document count and approximate p50, p90 and p99 of the phishing score.

    ``percentile_approx`` merges bounded sketches per partition (rank error at
    most 1/10,000 of the count) and returns values present in the data.
    """
    docs = phishing_score(index(spark, base_dir))
    q = F.percentile_approx("score", [0.5, 0.9, 0.99], 10000)
    return (docs.groupBy("model_version")
            .agg(F.count(F.lit(1)).alias("documents"), q.alias("q"))
            .select("model_version", "documents", F.col("q")[0].alias("p50"),
                    F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99")))


def accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """Share of stored verdicts that match the known label."""
    return M.accuracy(index(spark, base_dir))


def roc_auc(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact ROC AUC of stored phishing probabilities against known labels."""
    return M.exact_auc(phishing_score(index(spark, base_dir)), "score")


def roc_auc_binned(spark: SparkSession, base_dir: str) -> DataFrame:
    """ROC AUC from a curve reduced to about 1,000 bins, as Spark's evaluator reports it."""
    docs = phishing_score(index(spark, base_dir))
    auc = M.binned_auc(docs, "score")
    return M.class_counts(docs).withColumn("auc", F.lit(auc).cast("double"))


def confusion_matrix(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored verdicts by true and predicted class, empty cells included."""
    return M.confusion_matrix(index(spark, base_dir))


def classification_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per-class precision, recall, F1 and support, with macro and weighted averages."""
    return M.classification_report(index(spark, base_dir))


def model_version_metrics(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per served model version: volume, flag rate, accuracy and exact AUC."""
    docs = phishing_score(index(spark, base_dir))
    y = F.col("label")
    volume = (docs.groupBy("model_version")
              .agg(F.count(F.lit(1)).alias("documents"),
                   F.count_if(F.col("prediction") == 1.0).alias("flagged"),
                   F.count_if(y.isin(0.0, 1.0)).alias("labelled"),
                   F.count_if(y.isin(0.0, 1.0) & (F.col("prediction") == y)).alias("correct"))
              .withColumn("flag_rate", F.col("flagged") / F.col("documents"))
              .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("labelled"))))
    auc = M.exact_auc(docs, "score", group_cols=["model_version"]).select("model_version", "auc")
    return (volume.join(auc, "model_version", "left")
            .select("model_version", "documents", "flagged", "flag_rate", "labelled", "accuracy", "auc"))


def sender_domain_reputation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per sender domain: stored emails, distinct senders, phishing verdicts and rate, first and last seen.

    The domain is the part of the sender address after its last ``@``
    (``unknown`` senders and addresses without ``@`` keep the whole address).
    One aggregation with map-side combining; a bulk-mailing domain is
    pre-aggregated in every partition before the shuffle.
    """
    docs = index(spark, base_dir).withColumn("address", address_of("sender"))
    domain = F.regexp_replace("address", r"^.*@", "")
    seen = F.coalesce("date", "indexed_at")
    return (docs.groupBy(domain.alias("domain"))
            .agg(F.count(F.lit(1)).alias("emails"),
                 F.count_distinct("address").alias("senders"),
                 F.count_if(F.col("prediction") == 1.0).alias("phishing"),
                 F.min(seen).alias("first_seen"), F.max(seen).alias("last_seen"))
            .withColumn("rate", F.col("phishing") / F.col("emails"))
            .select("domain", "emails", "senders", "phishing", "rate", "first_seen", "last_seen"))


def subject_template(col):
    """A subject reduced to its template: lower-cased, digit runs as ``#``, spaces collapsed."""
    lowered = F.lower(F.coalesce(col, F.lit("")))
    return strip_space(F.regexp_replace(F.regexp_replace(lowered, "[0-9]+", "#"), r"[\s\p{Z}]+", " "))


def phishing_campaigns(spark: SparkSession, base_dir: str, min_emails: int = 1) -> DataFrame:
    """Stored phishing verdicts grouped into campaigns by subject template and link host.

    A document counts for every distinct host that its body links to (empty when it
    has no link). Per template and host:
    stored documents, distinct messages and sender addresses, first and last
    seen (date, or indexed_at when date is null). Groups with fewer than
    ``min_emails`` documents are left out. One aggregation with map-side
    combining; the distinct counts are pre-aggregated per group and value.
    """
    docs = index(spark, base_dir).where(F.col("prediction") == 1.0)
    linked = docs.withColumn("link", F.explode_outer(F.array_distinct(url_list("body"))))
    keyed = linked.select(
        "doc_id",
        subject_template(F.col("subject")).alias("subject_template"),
        F.coalesce(host(F.col("link")), F.lit("")).alias("link_host"),
        "message_id", address_of("sender").alias("address"),
        F.coalesce("date", "indexed_at").alias("seen")).distinct()
    return (keyed.groupBy("subject_template", "link_host")
            .agg(F.count(F.lit(1)).alias("emails"),
                 F.count_distinct("message_id").alias("messages"),
                 F.count_distinct("address").alias("senders"),
                 F.min("seen").alias("first_seen"), F.max("seen").alias("last_seen"))
            .where(F.col("emails") >= min_emails))


def verdict_drift(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per model version and UTC week: volume, phishing rate and mean score, and their change
    from the version's previous week with documents, to flag drifting models.

    A document's week is the Monday-start UTC week of its date, or of
    ``indexed_at`` when the date is null. The weekly table has one row per
    version and week, so the window that looks back one week is small.
    """
    docs = phishing_score(index(spark, base_dir))
    day = utc_date(F.coalesce("date", "indexed_at"))
    week = F.date_sub(day, (F.dayofweek(day) + 5) % 7)
    weekly = (docs.groupBy("model_version", week.alias("week_start"))
              .agg(F.count(F.lit(1)).alias("documents"),
                   F.count_if(F.col("prediction") == 1.0).alias("phishing"),
                   F.avg("score").alias("mean_score"))
              .withColumn("rate", F.col("phishing") / F.col("documents")))
    back = Window.partitionBy("model_version").orderBy("week_start")
    return (weekly
            .withColumn("rate_change", F.col("rate") - F.lag("rate").over(back))
            .withColumn("mean_score_change", F.col("mean_score") - F.lag("mean_score").over(back))
            .select("model_version", "week_start", "documents", "phishing", "rate", "mean_score",
                    "rate_change", "mean_score_change"))


def encode_json(df: DataFrame) -> DataFrame:
    """Each row as one JSON object under a null key, ready for a topic.

    Null fields are omitted and timestamps keep microseconds and their zone,
    so parsing the value with the table schema restores the row.
    """
    return df.select(F.lit(None).cast("string").alias("key"),
                     F.to_json(F.struct(*df.columns), JSON_OPTIONS).alias("value"))


def decode_json(values: DataFrame, schema=schemas.MAIL_INDEX) -> DataFrame:
    return values.select(F.from_json("value", schema, JSON_OPTIONS).alias("r")).select("r.*")


def json_encode_roundtrip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Stored prediction documents serialized as topic records, keyed by doc_id."""
    docs = index(spark, base_dir)
    encoded = docs.select("doc_id", F.lit(None).cast("string").alias("key"),
                          F.to_json(F.struct(*docs.columns), JSON_OPTIONS).alias("value"))
    return encoded


def pii_pseudonymize(spark: SparkSession, base_dir: str, secret: str = "unit-test-secret") -> DataFrame:
    """The index with catalog-tagged personal fields replaced by keyed pseudonyms."""
    fields = PV.tagged_fields(read_table(spark, base_dir, "field_tags"), PREDICTIONS_DATASET)
    docs = index(spark, base_dir).select("doc_id", "sender", "receiver", "date", "subject", "body", "prediction")
    return PV.pseudonymize(docs, fields, secret)


def retention_apply(spark: SparkSession, base_dir: str, as_of: str = "2024-07-01T00:00:00Z") -> DataFrame:
    """The index after the retention rules as of ``as_of``."""
    return PV.retention(index(spark, base_dir), as_of).select(
        "doc_id", "message_id", "sender", "receiver", "date", "subject", "body", "prediction",
        "content_cleared", "anonymized")


def subject_request_apply(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that remain after erasure and correction requests, with current addresses."""
    return PV.apply_subject_requests(index(spark, base_dir), read_table(spark, base_dir, "subject_requests"))


def subject_access_export(spark: SparkSession, base_dir: str) -> DataFrame:
    """For each access request, every stored email naming the address and its role."""
    return PV.access_export(index(spark, base_dir), read_table(spark, base_dir, "subject_requests"))


# ---- reference SQL (DuckDB dialect) over the stored tables as views ---------

_ADDRESS_SQL = "lower(trim(CASE WHEN regexp_matches({c}, '<[^>]*>') THEN regexp_extract({c}, '<([^>]*)>', 1) ELSE {c} END, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)))"

THREAT_TREND_SQL = r"""
SELECT CAST(date AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS emails,
       count(*) FILTER (WHERE prediction = 1.0) AS phishing,
       count(*) FILTER (WHERE prediction = 1.0) / count(*) AS rate
FROM mail_index WHERE date IS NOT NULL GROUP BY 1
"""

TOP_SENDERS_SQL = r"""
WITH a AS (SELECT """ + _ADDRESS_SQL.format(c="sender") + r""" AS address, prediction FROM mail_index),
c AS (SELECT address, count(*) AS emails, count(*) FILTER (WHERE prediction = 1.0) AS phishing FROM a GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY emails DESC, address) AS INTEGER) AS rank, address, emails, phishing
FROM c ORDER BY emails DESC, address LIMIT 20
"""

EMAIL_SEARCH_SQL = r"""
WITH m AS (
  SELECT * FROM mail_index
  WHERE prediction = 1.0 AND date >= TIMESTAMPTZ '2024-03-01 00:00:00+00' AND date < TIMESTAMPTZ '2024-04-01 00:00:00+00'
    AND (contains(lower(coalesce(subject, '')), 'account') OR contains(lower(coalesce(body, '')), 'account'))
    AND (contains(lower(coalesce(subject, '')), 'verify') OR contains(lower(coalesce(body, '')), 'verify')))
SELECT CAST(row_number() OVER (ORDER BY date DESC, message_id ASC NULLS LAST, doc_id) AS INTEGER) AS rank,
       doc_id, message_id, date, sender, subject, prediction
FROM m ORDER BY date DESC, message_id ASC NULLS LAST, doc_id LIMIT 50
"""

ACCURACY_SQL = r"""
SELECT count(*) AS rows, count(*) FILTER (WHERE prediction = label) AS correct,
       CASE WHEN count(*) = 0 THEN NULL ELSE count(*) FILTER (WHERE prediction = label) / count(*) END AS accuracy
FROM mail_index WHERE label IN (0.0, 1.0)
"""

CONFUSION_MATRIX_SQL = r"""
WITH g AS (SELECT l AS label, p AS prediction FROM (VALUES (0.0), (1.0)) a(l), (VALUES (0.0), (1.0)) b(p))
SELECT CAST(g.label AS DOUBLE) AS label, CAST(g.prediction AS DOUBLE) AS prediction,
       (SELECT count(*) FROM mail_index m WHERE m.label = g.label AND m.prediction = g.prediction) AS rows
FROM g
"""

_AUC_BODY = r"""
d AS (SELECT {g} probability[2] AS s, label FROM mail_index WHERE label IN (0.0, 1.0)),
r AS (SELECT {g} label, rank() OVER (PARTITION BY {p} ORDER BY s) AS lo,
             count(*) OVER (PARTITION BY {p}, s) AS ties FROM d),
t AS (SELECT {g} sum(CASE WHEN label = 1.0 THEN lo + (ties - 1) / 2.0 ELSE 0 END) AS rank_sum,
             count(*) FILTER (WHERE label = 1.0) AS positives, count(*) FILTER (WHERE label = 0.0) AS negatives
      FROM r GROUP BY ALL)
"""

ROC_AUC_SQL = "WITH " + _AUC_BODY.format(g="", p="1") + r"""
SELECT positives, negatives,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM t
"""

CLASSIFICATION_REPORT_SQL = r"""
WITH m AS (SELECT * FROM mail_index WHERE label IN (0.0, 1.0)),
c AS (SELECT cls, count(*) FILTER (WHERE label = cls AND prediction = cls) AS tp,
             count(*) FILTER (WHERE prediction = cls) AS pred, count(*) FILTER (WHERE label = cls) AS act
      FROM m, (VALUES (0.0), (1.0)) v(cls) GROUP BY cls),
p AS (SELECT cls, act AS support,
             CASE WHEN pred = 0 THEN 0.0 ELSE tp / pred END AS precision,
             CASE WHEN act = 0 THEN 0.0 ELSE tp / act END AS recall FROM c),
f AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM p),
tot AS (SELECT sum(support) AS n FROM f)
SELECT CASE WHEN cls = 0 THEN '0' ELSE '1' END AS class, precision, recall, f1, support FROM f
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT n FROM tot) FROM f
UNION ALL SELECT 'weighted avg',
       CASE WHEN (SELECT n FROM tot) = 0 THEN 0.0 ELSE sum(precision * support) / (SELECT n FROM tot) END,
       CASE WHEN (SELECT n FROM tot) = 0 THEN 0.0 ELSE sum(recall * support) / (SELECT n FROM tot) END,
       CASE WHEN (SELECT n FROM tot) = 0 THEN 0.0 ELSE sum(f1 * support) / (SELECT n FROM tot) END,
       (SELECT n FROM tot) FROM f
"""

MODEL_VERSION_METRICS_SQL = "WITH " + _AUC_BODY.format(g="model_version,", p="model_version") + r""",
v AS (SELECT model_version, count(*) AS documents, count(*) FILTER (WHERE prediction = 1.0) AS flagged,
             count(*) FILTER (WHERE label IN (0.0, 1.0)) AS labelled,
             count(*) FILTER (WHERE label IN (0.0, 1.0) AND prediction = label) AS correct
      FROM mail_index GROUP BY 1)
SELECT v.model_version, documents, flagged, flagged / documents AS flag_rate, labelled,
       CASE WHEN labelled = 0 THEN NULL ELSE correct / labelled END AS accuracy,
       CASE WHEN positives > 0 AND negatives > 0
            THEN (rank_sum - positives * (positives + 1) / 2.0) / (positives * negatives) END AS auc
FROM v LEFT JOIN t ON v.model_version = t.model_version
"""

PII_PSEUDONYMIZE_SQL = r"""
SELECT doc_id,
       CASE WHEN sender IS NULL THEN NULL ELSE sha256('unit-test-secret:' || """ + _ADDRESS_SQL.format(c="sender") + r""") END AS sender,
       CASE WHEN receiver IS NULL THEN NULL ELSE sha256('unit-test-secret:' || """ + _ADDRESS_SQL.format(c="receiver") + r""") END AS receiver,
       date, subject, body, prediction
FROM mail_index
"""

RETENTION_APPLY_SQL = r"""
WITH r AS (SELECT *, coalesce(date, indexed_at) AS ref FROM mail_index),
f AS (SELECT *, coalesce(ref < TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 30 DAYS, false) AS content_cleared,
             coalesce(ref < TIMESTAMPTZ '2024-07-01 00:00:00+00' - INTERVAL 6 MONTHS, false) AS anonymized FROM r)
SELECT doc_id, message_id,
       CASE WHEN anonymized THEN NULL ELSE sender END AS sender,
       CASE WHEN anonymized THEN NULL ELSE receiver END AS receiver,
       date,
       CASE WHEN content_cleared THEN NULL ELSE subject END AS subject,
       CASE WHEN content_cleared THEN NULL ELSE body END AS body,
       prediction, content_cleared, anonymized
FROM f
"""

SUBJECT_ACCESS_EXPORT_SQL = r"""
WITH q AS (SELECT request_id, lower(trim(address, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) AS addr FROM subject_requests
           WHERE lower(trim(kind, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))) = 'access' AND address IS NOT NULL),
d AS (SELECT *, """ + _ADDRESS_SQL.format(c="sender") + " AS sa, " + _ADDRESS_SQL.format(c="receiver") + r""" AS ra FROM mail_index)
SELECT q.request_id, d.doc_id,
       CASE WHEN d.sa = q.addr AND d.ra = q.addr THEN 'both' WHEN d.sa = q.addr THEN 'sender' ELSE 'receiver' END AS role,
       d.message_id, d.date, d.subject, d.prediction
FROM q JOIN d ON d.sa = q.addr OR d.ra = q.addr
"""

SENDER_DOMAIN_REPUTATION_SQL = r"""
WITH a AS (SELECT *, """ + _ADDRESS_SQL.format(c="sender") + r""" AS address FROM mail_index),
d AS (SELECT *, regexp_replace(address, '^.*@', '') AS domain, coalesce(date, indexed_at) AS seen FROM a)
SELECT domain, count(*) AS emails, count(DISTINCT address) AS senders,
       count(*) FILTER (WHERE prediction = 1.0) AS phishing, min(seen) AS first_seen, max(seen) AS last_seen,
       count(*) FILTER (WHERE prediction = 1.0) / count(*) AS rate
FROM d GROUP BY domain
"""

_SPACE = "' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)"

# Requests walked in (received_at, request_id) order for each sender and
# receiver field: each step takes the next request naming the field's current
# address; a correction replaces the field, an erasure ends the walk.
SUBJECT_REQUEST_APPLY_SQL = r"""WITH RECURSIVE q AS (
  SELECT request_id, received_at, lower(trim(kind, """ + _SPACE + r""")) AS kind,
         lower(trim(address, """ + _SPACE + r""")) AS addr, replacement
  FROM subject_requests
  WHERE lower(trim(kind, """ + _SPACE + r""")) IN ('erase', 'correct') AND address IS NOT NULL),
fields AS (
  SELECT doc_id, 'sender' AS field, sender AS value FROM mail_index
  UNION ALL SELECT doc_id, 'receiver', receiver FROM mail_index),
walk(doc_id, field, value, t, rid, corrected, erased, step) AS (
  SELECT doc_id, field, value, TIMESTAMPTZ '0001-01-01 00:00:00+00', -1, false, false, 0 FROM fields
  UNION ALL
  SELECT w.doc_id, w.field,
         CASE WHEN n.kind = 'correct' THEN n.replacement ELSE w.value END,
         n.received_at, n.request_id, w.corrected OR n.kind = 'correct', n.kind = 'erase', w.step + 1
  FROM walk w, LATERAL (
    SELECT * FROM q WHERE q.addr = """ + _ADDRESS_SQL.format(c="w.value") + r"""
      AND (q.received_at > w.t OR (q.received_at = w.t AND q.request_id > w.rid))
    ORDER BY q.received_at, q.request_id LIMIT 1) n
  WHERE NOT w.erased),
last AS (SELECT * FROM walk QUALIFY row_number() OVER (PARTITION BY doc_id, field ORDER BY step DESC) = 1),
docs AS (
  SELECT doc_id, bool_or(erased) AS erased, bool_or(corrected) AS corrected,
         any_value(value) FILTER (WHERE field = 'sender') AS sender,
         any_value(value) FILTER (WHERE field = 'receiver') AS receiver
  FROM last GROUP BY doc_id)
SELECT doc_id, sender, receiver, corrected FROM docs WHERE NOT erased
"""

PHISHING_CAMPAIGNS_SQL = r"""
WITH d AS (SELECT *, regexp_extract_all(body, 'https?://[^ \t\n\x0B\f\r<>''"]+') AS u FROM mail_index WHERE prediction = 1.0),
l AS (SELECT *, unnest(CASE WHEN len(u) > 0 THEN u ELSE [''] END) AS link FROM d),
k AS (SELECT DISTINCT doc_id, trim(regexp_replace(regexp_replace(lower(coalesce(subject, '')), '[0-9]+', '#', 'g'), '[\s\p{Z}]+', ' ', 'g')) AS subject_template,
             coalesce(lower(regexp_replace(regexp_replace(regexp_replace(regexp_extract(link, '^[^:]+://([^/?#]*)', 1),
                      '^.*@', ''), ':[0-9]+$', ''), '^\[(.*)\]$', '\1')), '') AS link_host,
             message_id, """ + _ADDRESS_SQL.format(c="sender") + r""" AS address, coalesce(date, indexed_at) AS seen
      FROM l)
SELECT subject_template, link_host, count(*) AS emails, count(DISTINCT message_id) AS messages,
       count(DISTINCT address) AS senders, min(seen) AS first_seen, max(seen) AS last_seen
FROM k GROUP BY ALL
"""

VERDICT_DRIFT_SQL = r"""
WITH d AS (SELECT model_version, prediction, probability[2] AS score,
                  CAST(coalesce(date, indexed_at) AT TIME ZONE 'UTC' AS DATE) AS day FROM mail_index),
w AS (SELECT model_version, CAST(date_trunc('week', day) AS DATE) AS week_start, count(*) AS documents,
             count(*) FILTER (WHERE prediction = 1.0) AS phishing, avg(score) AS mean_score,
             count(*) FILTER (WHERE prediction = 1.0) / count(*) AS rate
      FROM d GROUP BY ALL)
SELECT model_version, week_start, documents, phishing, rate, mean_score,
       rate - lag(rate) OVER (PARTITION BY model_version ORDER BY week_start) AS rate_change,
       mean_score - lag(mean_score) OVER (PARTITION BY model_version ORDER BY week_start) AS mean_score_change
FROM w
"""
