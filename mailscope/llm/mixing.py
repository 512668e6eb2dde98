"""Mix sources to target weights by hash thresholds.

A source below its target is repeated, one above it is thinned out. Which documents
get one copy more than the others is decided by a hash of their id, so reruns agree.
The threshold comes from histograms of words by source and hash bucket: the first
finds the bucket in which the budget runs out, the next ones look into that bucket
only. No rows are sorted, and each task keeps sums only.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.session import cut_lineage
from mailscope.sources.tables import read_table

GAP = r"[\x20\x09-\x0D]+"
WEIGHTS = (1, 2, 3)
MAX_COPIES = 3
BITS, LEVELS = 16, 3


class Mixture(NamedTuple):
    """``plan``: one row per source with its target and threshold. ``sizes``: one row per document."""

    plan: DataFrame
    sizes: DataFrame


def _ticket(doc: Column) -> Column:
    """A 48-bit number drawn from the document's id."""
    return F.shiftrightunsigned(F.xxhash64(doc.cast("string"), F.lit("mixture")), 64 - BITS * LEVELS)


def targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """Add ``target`` to rows of ``source`` and ``source_size``.

    Sources in code point order (null last) weigh ``weights`` in turn and share the
    total size. A target stops at ``max_copies`` times the source's size, and the
    excess goes to the others by weight.
    """
    # One row per source is small next to its documents, so one ordered pass is enough.
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = F.pmod(F.row_number().over(order) - 1, F.lit(len(weights))) + 1
    every = Window.partitionBy()
    full = F.col("full")
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn.cast("int")))
        .withColumn("full", F.col("source_size") / F.col("weight"))
        # The share of one unit of weight if all sources that fill up earlier are full.
        .withColumn("before", F.coalesce(F.sum("source_size").over(Window.orderBy(full).rangeBetween(
            Window.unboundedPreceding, Window.currentRow)), F.lit(0)) - F.sum("source_size").over(Window.partitionBy(full)))
        .withColumn("open", F.sum("weight").over(Window.orderBy(full.desc()).rangeBetween(
            Window.unboundedPreceding, Window.currentRow)))
        .withColumn("share", (F.sum("source_size").over(every) - max_copies * F.col("before")) / F.col("open"))
        .withColumn("target", F.least(F.max("share").over(every) * F.col("weight"),
                                      max_copies * F.col("source_size").cast("double")))
        .select("source", "source_size", "target"))


def plan_mixture(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                 source_column: str = "source", weights: tuple[int, ...] = WEIGHTS,
                 max_copies: int = MAX_COPIES) -> Mixture:
    """Targets and thresholds of all sources of ``docs``.

    A document's size is its number of words (null and blank texts: 0). Rows without
    an id share one ticket, and so do rows that repeat an id.
    """
    sizes = cut_lineage(docs.select(
        F.col(id_column).alias("doc"), F.col(source_column).alias("source"),
        F.coalesce(F.size(F.array_remove(F.split(F.col(text_column), GAP), "")), F.lit(0)).cast("long").alias("size"),
        _ticket(F.col(id_column)).alias("ticket")))
    plan = targets(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), weights, max_copies)
    plan = (plan.withColumn("copies", F.when(F.col("source_size") > 0, F.least(
                F.floor(F.col("target") / F.col("source_size") + 1e-12), F.lit(max_copies))).otherwise(0).cast("int"))
            .withColumn("rest", F.greatest(F.col("target") - F.col("copies") * F.col("source_size"), F.lit(0.0))))
    plan = cut_lineage(plan)

    found = plan.select(F.col("source").alias("of"), "rest", F.lit(0).cast("long").alias("bucket"))
    ahead = Window.partitionBy("of").orderBy("next")
    for level in range(1, LEVELS + 1):
        shift = BITS * (LEVELS - level)
        inside = F.col("source").eqNullSafe(F.col("of")) & (F.shiftright("ticket", shift + BITS) == F.col("bucket"))
        found = (sizes.join(found, inside)
                 .groupBy("of", "rest", F.shiftright("ticket", shift).alias("next")).agg(F.sum("size").alias("here"))
                 .withColumn("through", F.sum("here").over(ahead))
                 .where((F.col("through") > F.col("rest")) & (F.col("through") - F.col("here") <= F.col("rest")))
                 .select("of", (F.col("rest") - F.col("through") + F.col("here")).alias("rest"),
                         F.col("next").alias("bucket"), "here"))
    # The last bucket holds one ticket: take it if that brings the source nearer to its target.
    cut = found.select("of", (F.col("bucket") + (2 * F.col("rest") >= F.col("here")).cast("long")).alias("threshold"))
    plan = plan.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").select(
        "source", "source_size", "target", "copies", F.coalesce("threshold", F.lit(0)).alias("threshold"))
    return Mixture(cut_lineage(plan), sizes)


def _copies(ticket: Column, max_copies: int) -> Column:
    more = (ticket < F.col("threshold")).cast("int")
    return F.least(F.col("copies") + more, F.lit(max_copies))


def mix_sources(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", source_column: str = "source",
                weights: tuple[int, ...] = WEIGHTS, max_copies: int = MAX_COPIES) -> DataFrame:
    """The documents that the mixture takes, with ``mix_copies``, how often each is taken."""
    plan = plan_mixture(docs, id_column, text_column, source_column, weights, max_copies).plan
    plan = plan.select(F.struct("source", "copies", "threshold").alias("mix_plan"))
    copies = F.least(F.col("mix_plan.copies") + (_ticket(F.col(id_column)) < F.col("mix_plan.threshold")).cast("int"),
                     F.lit(max_copies))
    kept = [c for c in docs.columns if c != "mix_copies"]
    return (docs.join(plan, F.col(source_column).eqNullSafe(F.col("mix_plan.source")))
            .withColumn("mix_copies", copies).where("mix_copies > 0").select(*kept, "mix_copies"))


def source_mixture(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document a mixture of sources by weights 1, 2, 3 takes."""
    plan, sizes = plan_mixture(read_table(spark, base, "documents"))
    plan = plan.withColumnRenamed("source", "of")
    return (sizes.join(plan, F.col("source").eqNullSafe(F.col("of")))
            .select(F.col("doc").alias("doc_id"), "size", "source_size", "target",
                    (_copies(F.col("ticket"), MAX_COPIES) * F.col("size")).alias("taken")))
