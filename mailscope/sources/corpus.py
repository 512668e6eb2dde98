"""The labelled training corpus."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope import schemas


def read_csv_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read a corpus CSV with a header, multi-line quoted bodies and doubled quotes.

    Columns are selected by name and typed as strings; nothing is inferred. Texts stay
    as they are, spaces and line breaks included, and an empty field reads as null.
    A multi-line CSV file cannot be split, so the result is repartitioned by
    the caller when a file is large.
    """
    df = (spark.read
          .option("header", True).option("multiLine", True)
          .option("quote", '"').option("escape", '"').option("sep", ",")
          # a set line separator keeps the reader from guessing it from breaks inside a body
          .option("lineSep", "\n").option("emptyValue", "")
          .option("mode", "PERMISSIVE")
          .csv(path))
    return df.select(*[(F.nullif(df[f.name], F.lit("")) if f.name in df.columns else F.lit(None)).cast("string").alias(f.name)
                       for f in schemas.LABELLED_MAIL.fields])


def read_corpus(spark: SparkSession, path: str) -> DataFrame:
    """Read the corpus from CSV (``.csv``) or from a stored Parquet table."""
    if path.lower().endswith(".csv"):
        return read_csv_corpus(spark, path)
    return spark.read.parquet(path)
