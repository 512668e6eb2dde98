"""Evaluation metrics of stored or fresh verdicts.

All metrics are aggregations. The exact ROC AUC avoids a global sort in one
task: distinct scores are range-partitioned, each partition sums its own
pairs, and the few per-partition totals are combined with a small window.
"""

from __future__ import annotations

from pyspark import TaskContext
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T


def labelled(df: DataFrame, label_col: str = "label") -> DataFrame:
    """Rows whose label is 0.0 or 1.0."""
    return df.where(F.col(label_col).isin(0.0, 1.0))


def accuracy(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """``rows``, ``correct`` and ``accuracy`` (null when there are no rows), in one pass."""
    return (labelled(df, label_col)
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count_if(F.col(prediction_col) == F.col(label_col)).alias("correct"))
            .withColumn("accuracy", F.try_divide(F.col("correct").cast("double"), F.col("rows"))))


def confusion_matrix(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Counts for each (label, prediction) in {0,1}x{0,1}; empty cells give 0."""
    counts = (labelled(df, label_col)
              .groupBy(F.col(label_col).alias("label"), F.col(prediction_col).alias("prediction"))
              .agg(F.count(F.lit(1)).alias("rows")))
    spark = df.sparkSession
    grid = spark.range(4).select((F.col("id") / 2).cast("int").cast("double").alias("label"),
                                 (F.col("id") % 2).cast("double").alias("prediction"))
    return (grid.join(counts, ["label", "prediction"], "left")
            .select("label", "prediction", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")))


def _ratio(num: Column, den: Column) -> Column:
    return F.when(den == 0, F.lit(0.0)).otherwise(num.cast("double") / den)


def classification_report(df: DataFrame, label_col: str = "label", prediction_col: str = "prediction") -> DataFrame:
    """Per-class precision, recall, F1 and support, plus macro and weighted averages."""
    y, p = F.col(label_col), F.col(prediction_col)
    c = (labelled(df, label_col)
         .agg(F.count_if((y == 1) & (p == 1)).alias("tp1"), F.count_if((y == 0) & (p == 0)).alias("tp0"),
              F.count_if(p == 1).alias("pred1"), F.count_if(p == 0).alias("pred0"),
              F.count_if(y == 1).alias("act1"), F.count_if(y == 0).alias("act0")))
    per_class = []
    for k in ("0", "1"):
        prec = _ratio(F.col(f"tp{k}"), F.col(f"pred{k}"))
        rec = _ratio(F.col(f"tp{k}"), F.col(f"act{k}"))
        per_class.append((k, prec, rec, F.col(f"act{k}")))
    cols = {}
    for k, prec, rec, sup in per_class:
        cols[f"p{k}"] = prec
        cols[f"r{k}"] = rec
        cols[f"s{k}"] = sup
    c = c.withColumns(cols)
    c = c.withColumns({f"f{k}": F.when(F.col(f"p{k}") + F.col(f"r{k}") == 0, F.lit(0.0))
                       .otherwise(2 * F.col(f"p{k}") * F.col(f"r{k}") / (F.col(f"p{k}") + F.col(f"r{k}")))
                       for k in ("0", "1")})
    total = F.col("s0") + F.col("s1")

    def weighted(m):
        return F.when(total == 0, F.lit(0.0)).otherwise((F.col(f"{m}0") * F.col("s0") + F.col(f"{m}1") * F.col("s1")) / total)

    def row(name, prec, rec, f1, support):
        return F.struct(F.lit(name).alias("class"), prec.cast("double").alias("precision"),
                        rec.cast("double").alias("recall"), f1.cast("double").alias("f1"),
                        support.cast("long").alias("support"))

    rows = F.array(
        row("0", F.col("p0"), F.col("r0"), F.col("f0"), F.col("s0")),
        row("1", F.col("p1"), F.col("r1"), F.col("f1"), F.col("s1")),
        row("macro avg", (F.col("p0") + F.col("p1")) / 2, (F.col("r0") + F.col("r1")) / 2,
            (F.col("f0") + F.col("f1")) / 2, total),
        row("weighted avg", weighted("p"), weighted("r"), weighted("f"), total),
    )
    return c.select(F.inline(rows)).select("class", "precision", "recall", "f1", F.col("support").cast("long"))


def _partition_partials(group_names: list[str]):
    import numpy as np
    import pandas as pd

    def run(batches):
        pid = TaskContext.get().partitionId()
        acc: dict = {}
        for pdf in batches:
            if pdf.empty:
                continue
            parts = pdf.groupby(group_names, sort=False, dropna=False) if group_names else [((), pdf)]
            for key, sub in parts:
                key = key if isinstance(key, tuple) else (key,)
                pos = sub["pos"].to_numpy(dtype="float64")
                neg = sub["neg"].to_numpy(dtype="float64")
                state = acc.setdefault(key, [0.0, 0.0, 0.0])
                # negatives strictly below each score in this partition; ties count one half
                below = state[2] + np.cumsum(neg) - neg
                state[0] += float(np.sum(pos * (below + 0.5 * neg)))
                state[1] += float(pos.sum())
                state[2] += float(neg.sum())
        rows = [dict(zip(group_names, key), _pid=pid, _num=s[0], _pos=s[1], _neg=s[2]) for key, s in acc.items()]
        if rows:
            yield pd.DataFrame(rows, columns=group_names + ["_pid", "_num", "_pos", "_neg"])

    return run


def exact_auc(df: DataFrame, score_col: str, label_col: str = "label",
              group_cols: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Exact ROC AUC (ties count one half) per group, with positive and negative counts.

    ``auc`` is null when a class is empty.
    """
    groups = list(group_cols or [])
    y = F.col(label_col)
    distinct = (labelled(df, label_col)
                .groupBy(*groups, F.col(score_col).alias("_score"))
                .agg(F.count_if(y == 1).cast("double").alias("pos"),
                     F.count_if(y == 0).cast("double").alias("neg")))
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = distinct.repartitionByRange(n, *groups, "_score").sortWithinPartitions(*groups, "_score")
    group_fields = [df.schema[g] for g in groups]
    schema = T.StructType([T.StructField(f.name, f.dataType) for f in group_fields] + [
        T.StructField("_pid", T.IntegerType()), T.StructField("_num", T.DoubleType()),
        T.StructField("_pos", T.DoubleType()), T.StructField("_neg", T.DoubleType())])
    partials = ranged.mapInPandas(_partition_partials(groups), schema)
    lower = (Window.partitionBy(*groups).orderBy("_pid")
             .rowsBetween(Window.unboundedPreceding, -1)) if groups else \
        Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    combined = partials.withColumn("_below", F.coalesce(F.sum("_neg").over(lower), F.lit(0.0)))
    totals = combined.groupBy(*groups).agg(
        F.sum(F.col("_num") + F.col("_pos") * F.col("_below")).alias("_pairs"),
        F.coalesce(F.sum("_pos"), F.lit(0)).cast("long").alias("positives"),
        F.coalesce(F.sum("_neg"), F.lit(0)).cast("long").alias("negatives"))
    return totals.select(*groups, "positives", "negatives",
                         F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                                F.col("_pairs") / (F.col("positives") * F.col("negatives"))).alias("auc"))


def class_counts(df: DataFrame, label_col: str = "label") -> DataFrame:
    y = F.col(label_col)
    return labelled(df, label_col).agg(F.count_if(y == 1).alias("positives"), F.count_if(y == 0).alias("negatives"))


def binned_auc(df: DataFrame, score_col: str, label_col: str = "label", bins: int = 1000) -> float | None:
    """ROC AUC from Spark's evaluator with the curve reduced to about ``bins`` points."""
    rows = labelled(df, label_col).select(F.col(score_col).cast("double").alias("score"),
                                          F.col(label_col).cast("double").alias("label"))
    evaluator = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label",
                                              metricName="areaUnderROC", numBins=bins)
    return evaluator.evaluate(rows)
