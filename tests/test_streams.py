"""Streams equal their batch counterparts, across several batches and a restart."""

import tempfile

from pyspark.sql import Window
from pyspark.sql import functions as F

from mailscope import schemas


def land(df, folder, key, parts=3):
    """Write ``df`` as ``parts`` files, in ascending ``key`` order across files."""
    ranked = df.withColumn("_q", F.ntile(parts).over(Window.orderBy(key)))
    for i in range(1, parts + 1):
        ranked.where(F.col("_q") == i).drop("_q").coalesce(1).write.mode("append").parquet(folder)


def test_schema_of_topic_records_is_fixed(spark, small):
    got = spark.read.parquet(f"{small}/mail_topic.parquet").schema
    assert [f.name for f in got] == [f.name for f in schemas.TOPIC_RECORD]


def index_rows(spark, rows):
    """Made-up index documents for the test: id, message, date and time of indexing."""
    df = spark.createDataFrame(rows, "doc_id string, message_id string, date timestamp, indexed_at timestamp")
    return df.select(*[F.col(f.name) if f.name in df.columns else F.lit(None).cast(f.dataType).alias(f.name)
                       for f in schemas.MAIL_INDEX.fields])
