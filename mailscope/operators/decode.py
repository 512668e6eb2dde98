"""Decoding of raw topic records into typed email columns.

A landed topic may hold the same record twice (same partition and offset).
Every job first keeps one row per record, then parses the value as UTF-8 JSON
with a fixed schema. Non-objects decode to all-null fields; a bad ``date``
nulls that field only.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mailscope import schemas
from mailscope.functions.dates import epoch_seconds, parse_date_text, utc_date
from mailscope.functions.text import label_value

RECORD_KEY = ["partition", "offset"]
DECODED_FIELDS = ["message_id", "sender", "receiver", "date", "subject", "body", "urls", "label"]

# Defaults the scoring and link jobs apply before deriving features.
SCORING_DEFAULTS = {"sender": "unknown", "subject": "", "body": "", "urls": "0"}


def distinct_records(topic: DataFrame) -> DataFrame:
    """One row per (partition, offset); copies of a landed record are equal rows."""
    return topic.dropDuplicates(RECORD_KEY)


def json_text(value: Column) -> Column:
    """The record value as text, or null when its bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))


def parse_objects(df: DataFrame, text: Column, schema: T.DataType, keep: list[str]) -> DataFrame:
    """``keep`` and ``json``: the fields of a JSON object, or null when the text is anything else.

    The parser alone stops after the first value and ignores what follows. Read as the
    first of two array items, a text with something after its object gives another
    number of items, or none.
    """
    strict = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
    items = F.from_json(F.concat(F.lit("["), text, F.lit(",{}]")), T.ArrayType(schema), strict)
    return (df.select(*keep, items.alias("_items"))
            .select(*keep, F.when(F.size("_items") == 2, F.get("_items", F.lit(0))).alias("json")))


def _parsed(records: DataFrame, keep: list[str]) -> DataFrame:
    return parse_objects(records, json_text(F.col("value")), schemas.RAW_EMAIL, keep)


def _text(name: str) -> Column:
    """A variant field as text, whatever its JSON type."""
    return F.try_variant_get(f"json.{name}", "$", "string")


def _string(name: str) -> Column:
    """A variant field that is a JSON string; null for numbers, objects and other types."""
    return F.when(F.schema_of_variant(f"json.{name}") == "STRING", _text(name))


def _date() -> Column:
    """The date key as a timestamp: a readable text, or a number of epoch seconds."""
    is_number = F.schema_of_variant("json.date").rlike("^(BIGINT|DOUBLE|DECIMAL)")
    number = F.when(is_number, F.try_variant_get("json.date", "$", "double"))
    return F.coalesce(parse_date_text(_string("date")), epoch_seconds(number))


def decode_values(records: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Parse ``value`` into the eight email fields plus ``is_object``.

    ``date`` becomes a timestamp: ISO-8601 or mail-header text, or a JSON number
    of epoch seconds. ``date_text`` keeps the raw text form of the key. ``has_id`` is
    true where ``message_id`` is a string that is not empty.
    """
    keep = keep if keep is not None else [c for c in records.columns if c not in ("key", "value")]
    return _parsed(records, keep).select(
        *keep, F.col("json").isNotNull().alias("is_object"), _text("message_id").alias("message_id"),
        (F.length(_string("message_id")) > 0).alias("has_id"),
        "json.sender", "json.receiver", _date().alias("date"), _text("date").alias("date_text"),
        "json.subject", "json.body", "json.urls", _text("label").alias("label"))


def decode_topic(topic: DataFrame) -> DataFrame:
    """Distinct records of a landed topic, decoded.

    Values are decoded before the records are de-duplicated. Copies decode to
    equal rows, and the de-duplication then shuffles only the decoded fields a
    job goes on to use (Catalyst prunes the rest), not whole JSON values.
    """
    return decode_values(topic).dropDuplicates(RECORD_KEY)


def fill_defaults(decoded: DataFrame, defaults: dict | None = None) -> DataFrame:
    """Scoring defaults for missing fields and a numeric label.

    Empty strings are kept; only nulls are replaced.
    """
    out = decoded.fillna(defaults or SCORING_DEFAULTS)
    if "label" in out.columns:
        out = out.withColumn("label", label_value("label"))
    return out


def _no_message_id() -> Column:
    """True for an object without a non-empty string ``message_id``."""
    return F.col("json").isNotNull() & (F.coalesce(F.length(_string("message_id")), F.lit(0)) == 0)


def split_quarantine(topic: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Distinct records split into (valid, quarantined).

    Quarantined rows carry ``reason`` and ``raw`` (the value as UTF-8 text with
    invalid bytes replaced); valid rows are passed on unchanged. Copies are dropped
    after the split, so quarantining shuffles only the few records that fail.
    """
    reason = (F.when(F.col("json").isNull(), F.lit("not_json_object"))
               .when(_no_message_id(), F.lit("missing_message_id")))
    checked = _parsed(topic, topic.columns).select(*topic.columns, reason.alias("reason"))
    quarantined = checked.where(F.col("reason").isNotNull()).select(
        "partition", "offset", "timestamp", "reason",
        F.make_valid_utf8(F.col("value").cast("string")).alias("raw"))
    valid = checked.where(F.col("reason").isNull()).drop("reason")
    return distinct_records(valid), distinct_records(quarantined)


def quality_counts(topic: DataFrame) -> DataFrame:
    """Per UTC day of producer time: rows, records and counts of quality problems.

    Each row is reduced to four flags before copies of a record are brought together.
    """
    is_object = F.col("json").isNotNull()
    problems = {"not_object": ~is_object, "no_message_id": _no_message_id(), "bad_date": is_object & _date().isNull(),
                "labelled": F.coalesce(_string("label").isin("0", "1"), F.lit(False))}
    flags = _parsed(topic, [*RECORD_KEY, "timestamp"]).select(
        *RECORD_KEY, "timestamp", *[flag.alias(name) for name, flag in problems.items()])
    per_record = flags.groupBy(*RECORD_KEY).agg(
        F.count(F.lit(1)).alias("copies"), F.min("timestamp").alias("timestamp"),
        *[F.bool_or(name).alias(name) for name in problems])
    return (per_record.groupBy(utc_date("timestamp").alias("day"))
            .agg(F.sum("copies").alias("rows"), F.count(F.lit(1)).alias("records"),
                 *[F.count_if(name).alias(name) for name in problems])
            .select("day", "rows", "records", (F.col("rows") - F.col("records")).alias("landed_twice"),
                    "not_object", "no_message_id", "bad_date", "labelled"))


def field_usage(topic: DataFrame) -> DataFrame:
    """Per top-level key of the JSON objects: how often it is present, its JSON types and mail addresses.

    Only names, types and one flag of each record are shuffled.
    """
    text = json_text(F.col("value"))
    parsed = parse_objects(topic, text, T.MapType(T.StringType(), T.VariantType()), RECORD_KEY)
    value = F.try_element_at("json", F.col("name"))
    kind = F.coalesce(F.schema_of_variant(value), F.lit("VOID"))
    has_address = F.try_variant_get(value, "$", "string").rlike("[A-Za-z0-9]@[A-Za-z0-9]")
    fields = (parsed.select(*RECORD_KEY, "json", F.explode(F.array_distinct(F.map_keys("json"))).alias("name"))
              .select(*RECORD_KEY, "name", kind.alias("kind"), ((kind == "STRING") & has_address).alias("address"))
              .dropDuplicates([*RECORD_KEY, "name"]))
    number = F.col("kind").rlike("^(BIGINT|DOUBLE|DECIMAL)")
    return fields.groupBy(F.col("name").alias("field_path")).agg(
        F.count(F.lit(1)).alias("present"), F.count_if(F.col("kind") == "VOID").alias("nulls"),
        F.count_if(F.col("kind") == "STRING").alias("strings"), F.count_if(number).alias("numbers"),
        F.count_if(~number & ~F.col("kind").isin("VOID", "STRING")).alias("others"),
        F.count_if("address").alias("addresses"))


def route_records(topic: DataFrame, quarantine_dir: str) -> DataFrame:
    """Append quarantined records to their own table and return the valid ones unchanged."""
    valid, quarantined = split_quarantine(topic)
    quarantined.write.mode("append").parquet(quarantine_dir)
    return valid
