"""Splits and metrics checked against brute force on rows built here and on stored tables."""

import math
import random

import pandas as pd

from mailscope.operators import metrics as M
from mailscope.plans import corpus


def brute_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    total = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return total / (len(pos) * len(neg))


def test_auc_example(spark):
    df = spark.createDataFrame([(0.0, 0.1), (0.0, 0.5), (1.0, 0.5), (1.0, 0.9)], "label double, s double")
    assert abs(M.exact_auc(df, "s").first()["auc"] - 0.875) < 1e-12


def test_auc_random_ties_and_groups(spark):
    rng = random.Random(7)
    rows = [(rng.choice(["a", "b", "c"]), float(rng.randint(0, 1)), round(rng.random(), 2)) for _ in range(3000)]
    rows += [("d", 1.0, 0.5)]  # a group with one class only
    df = spark.createDataFrame(rows, "g string, label double, s double")
    got = {r["g"]: r["auc"] for r in M.exact_auc(df, "s", group_cols=["g"], partitions=7).collect()}
    for g in "abc":
        sub = [(s, y) for gg, y, s in rows if gg == g]
        assert abs(got[g] - brute_auc([s for s, _ in sub], [y for _, y in sub])) < 1e-9
    assert got["d"] is None


def test_classification_report_zero_denominators(spark):
    df = spark.createDataFrame([(0.0, 0.0), (0.0, 0.0)], "label double, prediction double")
    rows = {r["class"]: r for r in M.classification_report(df).collect()}
    assert rows["1"]["precision"] == 0.0 and rows["1"]["support"] == 0
    assert rows["weighted avg"]["f1"] == 1.0 and rows["macro avg"]["f1"] == 0.5


def test_stratified_split_exact_shares(spark, medium):
    out = corpus.stratified_split(spark, medium).toPandas()
    lm = pd.read_parquet(f"{medium}/labelled_mail.parquet")
    lab = pd.to_numeric(lm["label"].str.strip(), errors="coerce")
    assert len(out) == int(lab.isin([0.0, 1.0]).sum())
    for cls, group in out.groupby("class"):
        n = len(group)
        assert (group["split"] == "test").sum() == math.floor(0.2 * n + 0.5)


def test_hash_split_is_content_based(spark, small):
    a = corpus.hash_split(spark, small).toPandas()
    b = corpus.hash_split(spark, small).repartition(3).toPandas()
    key = list(a.columns)
    assert a.sort_values(key).reset_index(drop=True).equals(b.sort_values(key).reset_index(drop=True))


def test_random_split_share(spark, medium):
    out = corpus.random_split(spark, medium).toPandas()
    n = len(out)
    test = (out["split"] == "test").sum()
    assert abs(test - 0.2 * n) <= 4 * math.sqrt(0.16 * n)


def test_auc_without_labels_has_zero_counts(spark):
    rows = spark.createDataFrame([(0.5, None), (0.7, None)], "p double, label double")
    assert tuple(M.exact_auc(rows, "p").first()) == (0, 0, None)
