"""Keep or drop documents by their form: fixed rules first, then boosted trees over text statistics."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.boosting import Trees, score, train
from mailscope.llm.statistics import COUNTS, RATIOS, counts, ratios
from mailscope.llm.words import chunks, words
from mailscope.session import cut_lineage
from mailscope.sources.tables import read_table

# Labelled documents that the trees learn from. Their statistics fit in the driver's memory (100 bytes each).
SAMPLE = 20_000
KEEP_FROM = 0.5
# Whether a higher value may only raise (1) or only lower (-1) the score; the others are free.
DIRECTIONS = {"symbols": -1, "duplicate_lines": -1, "repeated_words": -1, "distinct_words": 1}


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunks(batch.column("text")):
            found = counts(chunk, words(chunk))
            doc = batch.column("doc").slice(chunk.first, len(chunk.texts) - 1)
            yield pa.RecordBatch.from_arrays([doc, *[pa.array(found[c], pa.int64()) for c in COUNTS]], ["doc", *COUNTS])


def text_statistics(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``doc`` and the counts of ``statistics.COUNTS`` for each row; a null text counts as empty."""
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text")).mapInArrow(
        _count, f"doc {kind}, " + ", ".join(f"{c} long" for c in COUNTS))


def sample_labels(labels: DataFrame, id_column: str, label_column: str, size: int) -> DataFrame:
    """About ``size`` labelled ids at most, picked by a hash of the id: ``labelled`` and ``label`` (0 or 1)."""
    known = labels.where(F.col(label_column).isin(0, 1) & F.col(id_column).isNotNull())
    share = min(1.0, size / max(1, known.count()))
    ticket = F.pmod(F.xxhash64(id_column, F.lit("sample")), F.lit(1 << 30))
    return (known.where(ticket < int(share * (1 << 30)))
            .select(F.col(id_column).alias("labelled"), F.col(label_column).cast("int").alias("label")))


def _scorer(trees: Trees) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = ratios({c: batch.column(c).to_numpy(zero_copy_only=False) for c in COUNTS})
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(score(trees, rows))], [*batch.schema.names, "score"])

    return run


def apply_rules(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                label_column: str = "quality", sample: int = SAMPLE) -> DataFrame:
    """Statistics, score and verdict for each document.

    A text of fewer than 20 words, or with over 30% of its words in repeated
    eight-word windows, fails the base rules and is dropped. The others are kept if
    the trees give at least 0.5. They learn from about ``sample`` labelled documents;
    without labels of both classes, every other text gets the same verdict.
    """
    found = cut_lineage(text_statistics(docs, id_column, text_column))
    chosen = F.broadcast(sample_labels(labels, id_column, label_column, sample))
    table = found.join(chosen, F.col("doc") == F.col("labelled")).select(*COUNTS, "label").toPandas()
    directions = np.array([DIRECTIONS.get(name, 0) for name in RATIOS])
    trees = train(ratios({c: table[c].to_numpy() for c in COUNTS}), table["label"].to_numpy(float), directions)
    kind = docs.schema[id_column].dataType.simpleString()
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    return (found.mapInArrow(_scorer(trees), f"doc {kind}, " + ", ".join(f"{c} long" for c in COUNTS) + ", score double")
            .withColumn("base_failed", failed).withColumn("kept", ~failed & (F.col("score") >= KEEP_FROM)))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Which documents have the form of readable prose, and the counts behind the verdict."""
    judged = apply_rules(read_table(spark, base, "documents"), read_table(spark, base, "labels"))
    return judged.select(F.col("doc").alias("doc_id"), *COUNTS[:5], "base_failed", "kept", "score")
