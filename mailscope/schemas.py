"""Record schemas of the pipeline.

Personal-data fields carry ``{"pii": true}`` in their metadata so that
privacy jobs can find them from the schema as well as from the field catalog.
"""

from pyspark.sql import types as T

PII = {"pii": True}

# The five fields an email travels with from a producer to the ingest topic.
WIRE_FIELDS = ["sender", "receiver", "date", "subject", "body"]

WIRE_EMAIL = T.StructType([
    T.StructField("sender", T.StringType(), True, PII),
    T.StructField("receiver", T.StringType(), True, PII),
    T.StructField("date", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
])

INGEST_META = T.StructType([
    T.StructField("ingested_by", T.StringType()),
    T.StructField("timestamp", T.StringType()),
    T.StructField("kafka_topic", T.StringType()),
])

# A raw topic record as the ingest step stamps it. Where it matters whether the
# JSON value is a string or a number, the field is a variant.
RAW_EMAIL = T.StructType([
    T.StructField("message_id", T.VariantType()),
    T.StructField("sender", T.StringType(), True, PII),
    T.StructField("receiver", T.StringType(), True, PII),
    T.StructField("date", T.VariantType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("urls", T.StringType()),
    T.StructField("label", T.VariantType()),
])

# The landed topic: one row per delivered record.
TOPIC_RECORD = T.StructType([
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
])

LABELLED_MAIL = T.StructType([
    T.StructField("sender", T.StringType(), True, PII),
    T.StructField("receiver", T.StringType(), True, PII),
    T.StructField("date", T.StringType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("urls", T.StringType()),
    T.StructField("label", T.StringType()),
])

MAIL_INDEX = T.StructType([
    T.StructField("doc_id", T.StringType()),
    T.StructField("message_id", T.StringType()),
    T.StructField("sender", T.StringType(), True, PII),
    T.StructField("receiver", T.StringType(), True, PII),
    T.StructField("date", T.TimestampType()),
    T.StructField("subject", T.StringType()),
    T.StructField("body", T.StringType()),
    T.StructField("urls", T.StringType()),
    T.StructField("label", T.DoubleType()),
    T.StructField("probability", T.ArrayType(T.DoubleType())),
    T.StructField("prediction", T.DoubleType()),
    T.StructField("model_version", T.StringType()),
    T.StructField("indexed_at", T.TimestampType()),
])

MAILBOX_LISTING = T.StructType([
    T.StructField("poll_id", T.LongType()),
    T.StructField("mailbox", T.StringType()),
    T.StructField("polled_at", T.TimestampType()),
    T.StructField("messages", T.ArrayType(T.StructType([T.StructField("id", T.StringType())]))),
])

HTTP_OBSERVATION = T.StructType([
    T.StructField("url", T.StringType()), T.StructField("observed_at", T.TimestampType()),
    T.StructField("status", T.IntegerType()), T.StructField("location", T.StringType()), T.StructField("error", T.StringType()),
])
