"""Remove passages of three or more lines, or of more than 50 words, that occurred before.

Every run of three consecutive lines is hashed, and every run of one or two lines that
holds more than 50 words. A run found more than once stays where it first occurs, in
order of document id and line, and all lines that later occurrences cover are removed.
Overlapping runs merge into passages of any length.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.sources.tables import read_table

WINDOW = 3
# Runs of fewer lines count if they hold more words than this.
SHORT_WORDS = 50


def _runs(length: int, window: int) -> Column:
    """Hash and line numbers of the runs of ``length`` lines that count as passages."""
    def run(start: Column) -> list[Column]:
        return [F.get("lines", start + i) for i in range(length)]

    starts = F.filter(F.expr("sequence(0, size(lines))"), lambda i: i + length <= F.size("lines"))
    if length < window:
        starts = F.filter(starts, lambda i: sum(x["words"] for x in run(i)) > SHORT_WORDS)
    return F.transform(starts, lambda i: F.struct(
        F.xxhash64(*[x["line"] for x in run(i)]).alias("hash"), F.array(*[x["at"] for x in run(i)]).alias("at")))


def repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                   window: int = WINDOW) -> DataFrame:
    """Lines to remove: ``doc``, ``digest`` of the text, and ``lines``, 0-based line numbers."""
    lines = F.transform(F.split(F.col(text_column), "\n"), lambda line, at: F.struct(at.alias("at"), F.trim(line).alias("line")))
    lines = F.transform(F.filter(lines, lambda x: x["line"] != ""), lambda x: F.struct(
        x["at"].alias("at"), x["line"].alias("line"), F.regexp_count(x["line"], F.lit(r"\S+")).alias("words")))
    runs = F.concat(*[_runs(length, window) for length in range(1, window + 1)])
    rows = (docs.select(F.col(id_column).alias("doc"), F.xxhash64(text_column).alias("digest"), lines.alias("lines"))
            .where(F.size("lines") > 0)
            .select("doc", "digest", F.explode(runs).alias("run")).select("doc", "digest", "run.hash", "run.at"))
    first = (rows.groupBy("hash").agg(F.min(F.struct("doc", "digest", "at")).alias("first"), F.count("*").alias("n"))
             .where("n > 1").select("hash", "first"))
    same = (F.col("first.doc").eqNullSafe(F.col("doc"))) & (F.col("first.digest") == F.col("digest"))
    later = rows.join(first, "hash").where(~(same & (F.col("first.at") == F.col("at"))))
    # A run may overlap its own first occurrence, whose lines stay.
    covered = F.when(same, F.array_except("at", "first.at")).otherwise(F.col("at"))
    return (later.select("doc", "digest", F.explode(covered).alias("line"))
            .groupBy("doc", "digest").agg(F.collect_set("line").alias("lines")))


def remove_repeated_lines(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          window: int = WINDOW) -> DataFrame:
    """``docs`` without the lines of repeated passages, and ``lines_removed``, their number.

    Lines are compared without surrounding spaces, and blank lines are skipped over.
    Repeats of one or two lines stay unless they hold more than 50 words; null and empty
    texts stay as they are. Rows that repeat an id with the same text count as one document, so they
    don't remove each other. A ``lines_removed`` column of the input is replaced.
    """
    gone = repeated_lines(docs, id_column, text_column, window).select(F.struct("doc", "digest", "lines").alias("gone_"))
    text = F.col(text_column)
    left = F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains("gone_.lines", at))
    match = (F.xxhash64(text) == F.col("gone_.digest")) & F.col(id_column).eqNullSafe(F.col("gone_.doc"))
    kept = [F.when(F.col("gone_").isNull(), text).otherwise(F.array_join(left, "\n")).alias(c) if c == text_column
            else F.col(c) for c in docs.columns if c != "lines_removed"]
    return docs.join(gone, match, "left").select(
        *kept, F.coalesce(F.size("gone_.lines"), F.lit(0)).alias("lines_removed"))


def documents_without_repeated_lines(spark: SparkSession, base: str) -> DataFrame:
    """All documents without the line passages that an earlier document or line already has."""
    return remove_repeated_lines(read_table(spark, base, "documents"))
