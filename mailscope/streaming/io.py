"""Stream sources and sinks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mailscope import schemas


def topic_stream(spark: SparkSession, path: str | None = None, topic: str | None = None,
                 servers: str | None = None, max_files_per_trigger: int | None = None,
                 schema=schemas.TOPIC_RECORD, starting_offsets: str = "earliest",
                 min_partitions: int | None = None, max_offsets_per_trigger: int | None = None) -> DataFrame:
    """Records of a topic as a stream: ``partition, offset, timestamp, key, value``.

    With ``servers`` the topic is read from Kafka, from ``starting_offsets``
    (``earliest`` to replay what is retained, ``latest`` for new records only)
    and split into at least ``min_partitions`` tasks, with at most
    ``max_offsets_per_trigger`` records in a batch; otherwise ``path`` names a
    landing folder or glob of Parquet files.
    """
    if servers:
        reader = (spark.readStream.format("kafka")
                  .option("kafka.bootstrap.servers", servers).option("subscribe", topic)
                  .option("startingOffsets", starting_offsets))
        if min_partitions:
            reader = reader.option("minPartitions", min_partitions)
        if max_offsets_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
        return (reader.load()
                .select("partition", "offset", "timestamp", "key", "value"))
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def table_stream(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Rows of a stored Parquet table (folder or glob) as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def as_topic_records(df: DataFrame) -> DataFrame:
    """Rows packed as topic records: a null key and the whole row as JSON text."""
    return df.select(F.lit(None).cast("string").alias("key"),
                     F.to_json(F.struct(*df.columns),
                               {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("value"))


def start_topic_sink(records: DataFrame, checkpoint: str, path: str | None = None, topic: str | None = None,
                     servers: str | None = None, name: str | None = None, trigger: dict | None = None) -> StreamingQuery:
    """Append topic records to Kafka (``servers``) or to a Parquet landing folder."""
    writer = records.writeStream.option("checkpointLocation", checkpoint).outputMode("append")
    if name:
        writer = writer.queryName(name)
    writer = writer.trigger(**(trigger or {"availableNow": True}))
    if servers:
        return (writer.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic)
                .option("kafka.acks", "1").option("kafka.compression.type", "snappy").start())
    return writer.format("parquet").option("path", path).start()


def start_table_sink(df: DataFrame, path: str, checkpoint: str, partition_by: list[str] | None = None,
                     trigger: dict | None = None) -> StreamingQuery:
    """Append rows to a Parquet table; the file sink's log makes output exactly-once."""
    writer = (df.writeStream.format("parquet").option("path", path)
              .option("checkpointLocation", checkpoint).outputMode("append")
              .trigger(**(trigger or {"availableNow": True})))
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    return writer.start()


def drain(*queries: StreamingQuery) -> None:
    """Wait until available-now queries have processed all input; re-raise failures."""
    for q in queries:
        q.awaitTermination()
        if q.exception() is not None:
            raise q.exception()


def read_topic_values(spark: SparkSession, path: str, schema) -> DataFrame:
    """Parse the JSON values of a Parquet topic folder back into rows."""
    return (spark.read.parquet(path)
            .select(F.from_json("value", schema, {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}).alias("r"))
            .select("r.*"))
