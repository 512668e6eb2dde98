"""Jobs over the labelled training corpus."""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope import schemas
from mailscope.functions.dates import normalize_date_text
from mailscope.functions import text as TX
from mailscope.functions.text import hashed_structural_features, label_value
from mailscope.operators import splits as S
from mailscope.operators import vectorize as V
from mailscope.operators.ingest import assign_message_id as assign_id
from mailscope.operators.model import fit_vocab_featurizer, hashed_assembler
from mailscope.plans import topic as topic_sql
from mailscope.plans.topic import content_digest
from mailscope.session import job_folder
from mailscope.sources import read_table
from mailscope.sources.corpus import read_corpus
from mailscope.streaming.ingest import replay_corpus

CORPUS_COLUMNS = [f.name for f in schemas.LABELLED_MAIL.fields]
HASHED_DEFAULTS = {"sender": "unknown", "subject": "", "body": "", "urls": "0"}
VOCAB_DEFAULTS = {"receiver": "unknown", "subject": "", "body": ""}


def corpus(spark: SparkSession, base_dir: str) -> DataFrame:
    return read_table(spark, base_dir, "labelled_mail")


def usable(df: DataFrame) -> DataFrame:
    """Rows whose trimmed label reads as 0 or 1, with that number as ``class``."""
    return df.withColumn("class", label_value("label")).where(F.col("class").isin(0.0, 1.0))


def email_structural_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hashed recipe's structural features and link list, per corpus row."""
    df = corpus(spark, base_dir).fillna({"sender": "unknown", "subject": "", "body": ""})
    return hashed_structural_features(df).select(
        "sender", "subject", "body", "sender_digits", "subj_len", "subj_spec", "body_ip", "url_list", "url_count")


def vocab_structural_features(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vocabulary recipe's structural features, per corpus row."""
    df = corpus(spark, base_dir).fillna(VOCAB_DEFAULTS)
    return TX.vocab_structural_features(df).select(
        "sender", "subject", "body", "sender_digits", "subj_len", "subj_bang_dollar", "body_ip_url", "body_1000")


def text_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Subject tokens as the hashed recipe splits them, and those kept after stop words."""
    df = corpus(spark, base_dir).select(F.coalesce("subject", F.lit("")).alias("subject"))
    return V.tokens_and_kept(df, "subject").select(
        "subject", F.col("subject_tokens").alias("tokens"), F.col("subject_clean").alias("kept"))


def hashed_term_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct subject text, kept-token counts per hash bucket."""
    subjects = corpus(spark, base_dir).select(F.coalesce("subject", F.lit("")).alias("subject")).distinct()
    tf = V.term_counts(subjects, "subject")
    return tf.select("subject", F.explode(V.nonzero_buckets("subject_tf")).alias("s")).select(
        "subject", F.col("s.bucket").cast("int").alias("bucket"), F.col("s.count").cast("long").alias("count"))


def _hashed_inputs(spark: SparkSession, base_dir: str) -> DataFrame:
    return corpus(spark, base_dir).fillna(HASHED_DEFAULTS)


def hashed_idf(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per field and bucket: document frequency and ``ln((N+1)/(df+1))`` over all rows."""
    df = _hashed_inputs(spark, base_dir)
    parts = []
    for field in ("subject", "body"):
        tf = V.term_counts(df.select(field), field)
        parts.append(V.bucket_document_frequency(tf, field))
    return parts[0].unionByName(parts[1])


def hashed_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The hashed recipe's 605-wide model input per corpus row, IDF fitted on all rows."""
    df = hashed_structural_features(_hashed_inputs(spark, base_dir)).withColumn("label", label_value("label"))
    stages = V.hashed_text_stages("subject") + V.hashed_text_stages("body") + [hashed_assembler()]
    model = Pipeline(stages=stages).fit(df)
    return model.transform(df).select(
        "sender", "subject", "body", "label", vector_to_array("features").alias("features"))


def _vocab_docs(spark: SparkSession, base_dir: str) -> DataFrame:
    return usable(corpus(spark, base_dir)).fillna(VOCAB_DEFAULTS)


def subject_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 300 most frequent lower-cased subject terms of usable rows, with smoothed IDF."""
    docs = _vocab_docs(spark, base_dir).select(V.all_terms(F.col("subject"), lower=True).alias("terms"))
    return V.fit_vocabulary(docs, "terms")


def body_vocabulary(spark: SparkSession, base_dir: str) -> DataFrame:
    """The pruned body vocabulary: first 1,000 characters, case kept, df within 2%-90%."""
    docs = _vocab_docs(spark, base_dir).select(
        V.all_terms(F.substring("body", 1, 1000), lower=False).alias("terms"))
    return V.fit_vocabulary(docs, "terms", min_df=0.02, max_df=0.90)


def vocab_feature_vectors(spark: SparkSession, base_dir: str) -> DataFrame:
    """The vocabulary recipe's model input per usable corpus row."""
    docs = _vocab_docs(spark, base_dir)
    featurizer = fit_vocab_featurizer(docs)
    return featurizer.transform(docs).select(
        "sender", "subject", F.col("class").alias("label"), vector_to_array("features").alias("features"))


def corpus_profile(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per numeric label value: rows, distinct rows, missing fields, links, mean body length.

    Each row is reduced before the shuffle to a digest of its seven fields plus
    the few flags and the body length the profile needs; rows that are equal
    share all of them, so counting per digest counts copies exactly.
    """
    df = corpus(spark, base_dir)
    slim = df.select(
        content_digest(CORPUS_COLUMNS).alias("row"), label_value("label").alias("label_value"),
        F.col("sender").isNull().alias("no_sender"), F.col("subject").isNull().alias("no_subject"),
        F.col("body").isNull().alias("no_body"), F.coalesce(F.col("urls") == "1", F.lit(False)).alias("links"),
        F.length("body").alias("body_len"))
    per_row = slim.groupBy(*slim.columns).agg(F.count(F.lit(1)).alias("copies"))
    c = F.col("copies")
    return (per_row.groupBy("label_value")
            .agg(F.sum(c).alias("rows"),
                 F.count(F.lit(1)).alias("distinct_rows"),
                 F.sum(F.when(F.col("no_sender"), c).otherwise(0)).alias("null_sender"),
                 F.sum(F.when(F.col("no_subject"), c).otherwise(0)).alias("null_subject"),
                 F.sum(F.when(F.col("no_body"), c).otherwise(0)).alias("null_body"),
                 F.sum(F.when(F.col("links"), c).otherwise(0)).alias("with_links"),
                 (F.sum(F.col("body_len") * c) / F.sum(F.when(~F.col("no_body"), c))).alias("mean_body_length")))


def date_normalize(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each distinct non-null date text of the corpus and its normalized UTC form."""
    dates = corpus(spark, base_dir).select("date").where(F.col("date").isNotNull()).distinct()
    return dates.select("date", normalize_date_text("date").alias("normalized"))


def assign_message_id(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per distinct wire-field combination: a stable message id and the number of copies."""
    wire = corpus(spark, base_dir).select(*schemas.WIRE_FIELDS)
    return (wire.groupBy(*schemas.WIRE_FIELDS).agg(F.count(F.lit(1)).alias("copies"))
            .withColumn("message_id", assign_id(*schemas.WIRE_FIELDS))
            .select(*schemas.WIRE_FIELDS, "message_id", "copies"))


def corpus_count(spark: SparkSession, base_dir: str) -> DataFrame:
    """Number of corpus records."""
    return corpus(spark, base_dir).agg(F.count(F.lit(1)).alias("records"))


def label_cast(spark: SparkSession, base_dir: str) -> DataFrame:
    """Each raw label text, its numeric value, how many rows carry it and whether it is usable."""
    return (corpus(spark, base_dir).groupBy("label").agg(F.count(F.lit(1)).alias("rows"))
            .withColumn("label_value", label_value("label"))
            .select("label", "label_value", "rows",
                    F.coalesce(F.col("label_value").isin(0.0, 1.0), F.lit(False)).alias("usable")))


def hash_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """80/20 split by a content hash of the seven corpus fields."""
    return S.hash_split(corpus(spark, base_dir).select(*CORPUS_COLUMNS), CORPUS_COLUMNS)


def stratified_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """80/20 split of usable rows that keeps each class's share exactly."""
    df = usable(corpus(spark, base_dir).select(*CORPUS_COLUMNS)).withColumn("h", S.content_hash(CORPUS_COLUMNS))
    return S.stratified_split(df, "class", "h").select(*CORPUS_COLUMNS, "class", "split")


def random_split(spark: SparkSession, base_dir: str) -> DataFrame:
    """Seeded random 80/20 split of every corpus row."""
    return S.random_split(corpus(spark, base_dir).select(*CORPUS_COLUMNS))


def corpus_replay(spark: SparkSession, base_dir: str, n: int | None = None, corpus_path: str | None = None) -> DataFrame:
    """The corpus replayed as wire-email JSON lines; ``n=None`` replays every record.

    ``corpus_path`` names another corpus than the stored one, a CSV file or a Parquet table.
    """
    rows = read_corpus(spark, corpus_path) if corpus_path else corpus(spark, base_dir)
    return replay_corpus(rows, n, job_folder(spark, "corpus-replay") + "/lines")


# ---- reference SQL (DuckDB dialect) over the stored tables as views ---------

_TRIM = "trim({c}, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13))"

CORPUS_COUNT_SQL = "SELECT count(*) AS records FROM labelled_mail"

LABEL_CAST_SQL = r"""
SELECT label, try_cast(""" + _TRIM.format(c="label") + r""" AS DOUBLE) AS label_value, count(*) AS rows,
       coalesce(try_cast(""" + _TRIM.format(c="label") + r""" AS DOUBLE) IN (0.0, 1.0), false) AS usable
FROM labelled_mail GROUP BY label
"""

CORPUS_PROFILE_SQL = r"""
WITH l AS (SELECT *, try_cast(""" + _TRIM.format(c="label") + r""" AS DOUBLE) AS label_value FROM labelled_mail),
d AS (SELECT label_value, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM l) GROUP BY label_value)
SELECT l.label_value, count(*) AS rows, any_value(d.distinct_rows) AS distinct_rows,
       count(*) FILTER (WHERE sender IS NULL) AS null_sender, count(*) FILTER (WHERE subject IS NULL) AS null_subject,
       count(*) FILTER (WHERE body IS NULL) AS null_body, count(*) FILTER (WHERE urls = '1') AS with_links,
       avg(length(body)) AS mean_body_length
FROM l JOIN d ON l.label_value IS NOT DISTINCT FROM d.label_value GROUP BY l.label_value
"""

HASH_SPLIT_SQL = r"""
WITH k AS (SELECT *, concat_ws(chr(31), coalesce(sender, ''), coalesce(receiver, ''), coalesce(date, ''),
                               coalesce(subject, ''), coalesce(body, ''), coalesce(urls, ''), coalesce(label, '')) AS key
           FROM labelled_mail)
SELECT sender, receiver, date, subject, body, urls, label,
       CASE WHEN CAST(('0x' || substr(md5(key), 1, 8)) AS UBIGINT) % 100 < 20 THEN 'test' ELSE 'train' END AS split
FROM k
"""

EMAIL_STRUCTURAL_FEATURES_SQL = r"""
WITH d AS (SELECT coalesce(sender, 'unknown') AS sender, coalesce(subject, '') AS subject, coalesce(body, '') AS body
           FROM labelled_mail),
f AS (SELECT *, regexp_extract_all(body, 'https?://[^ \t\n\x0B\f\r<>''"]+') AS url_list FROM d)
SELECT sender, subject, body,
       CAST(length(regexp_replace(sender, '[^0-9]', '', 'g')) AS INTEGER) AS sender_digits,
       CAST(length(subject) AS INTEGER) AS subj_len,
       CAST(length(regexp_replace(subject, '[a-zA-Z0-9 ]', '', 'g')) AS INTEGER) AS subj_spec,
       CAST(regexp_matches(body, '(^|[^\p{L}\p{Nd}_])[0-9]{1,3}(\.[0-9]{1,3}){3}($|[^\p{L}\p{Nd}_])') AS INTEGER) AS body_ip,
       url_list, CAST(len(url_list) AS INTEGER) AS url_count
FROM f
"""

VOCAB_STRUCTURAL_FEATURES_SQL = r"""
WITH d AS (SELECT sender, coalesce(subject, '') AS subject, coalesce(body, '') AS body FROM labelled_mail)
SELECT sender, subject, body,
       CAST(coalesce(length(regexp_replace(sender, '[^\p{Nd}]', '', 'g')), 0) AS INTEGER) AS sender_digits,
       CAST(length(subject) AS INTEGER) AS subj_len,
       CAST(length(regexp_replace(subject, '[^!$]', '', 'g')) AS INTEGER) AS subj_bang_dollar,
       CAST(regexp_matches(body, 'https?://([0-9]{1,3}\.){3}[0-9]{1,3}') AS INTEGER) AS body_ip_url,
       substr(body, 1, 1000) AS body_1000
FROM d
"""

DATE_NORMALIZE_SQL = r"""
SELECT date, strftime(""" + topic_sql.date_text_sql("date") + r""" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS normalized
FROM (SELECT DISTINCT date FROM labelled_mail WHERE date IS NOT NULL)
"""

STRATIFIED_SPLIT_SQL = r"""
WITH u AS (SELECT *, try_cast(trim(label, ' ' || chr(9) || chr(10) || chr(11) || chr(12) || chr(13)) AS DOUBLE) AS class,
                  CAST(('0x' || substr(md5(concat_ws(chr(31), coalesce(sender, ''), coalesce(receiver, ''),
                       coalesce(date, ''), coalesce(subject, ''), coalesce(body, ''), coalesce(urls, ''),
                       coalesce(label, ''))), 1, 8)) AS UBIGINT) AS h
           FROM labelled_mail),
r AS (SELECT *, row_number() OVER (PARTITION BY class ORDER BY h) AS rn, count(*) OVER (PARTITION BY class) AS n
      FROM u WHERE class IN (0.0, 1.0))
SELECT sender, receiver, date, subject, body, urls, label, class,
       CASE WHEN rn <= floor(0.2 * n + 0.5) THEN 'test' ELSE 'train' END AS split
FROM r
"""

CORPUS_REPLAY_SQL = r"""
SELECT sender, receiver, strftime(""" + topic_sql.date_text_sql("date") + r""" AT TIME ZONE 'UTC', '%Y-%m-%dT%H:%M:%SZ') AS date,
       subject, body
FROM labelled_mail
"""
