"""Approximate queries stay inside their stated error bounds."""

import pandas as pd
import pytest
from pyspark.sql import functions as F

from mailscope.functions.text import address_of
from mailscope.operators import decode as D
from mailscope.plans import index, topic


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_distinct_senders_within_bound(spark, request, folder):
    base = request.getfixturevalue(folder)
    got = {r["day"]: (r["records"], r["senders"]) for r in topic.approx_distinct_senders(spark, base).collect()}
    decoded = D.decode_topic(spark.read.parquet(f"{base}/mail_topic.parquet"))
    exact = (decoded.where(F.col("is_object") & F.col("sender").isNotNull())
             .groupBy(F.to_date("timestamp").alias("day"))
             .agg(F.count(F.lit(1)).alias("records"), F.count_distinct(address_of("sender")).alias("senders")))
    for r in exact.collect():
        records, est = got[r["day"]]
        assert records == r["records"]
        bound = 0.05 * r["senders"] if r["senders"] >= 100 else 5
        assert abs(est - r["senders"]) <= bound


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_score_quantiles_rank_error(spark, request, folder):
    base = request.getfixturevalue(folder)
    docs = pd.read_parquet(f"{base}/mail_index.parquet")
    docs["score"] = docs["probability"].map(lambda p: p[1] if p is not None and len(p) > 1 else None)
    for r in index.approx_score_quantiles(spark, base).collect():
        scores = docs.loc[docs["model_version"] == r["model_version"], "score"].dropna()
        n = len(scores)
        assert r["documents"] == (docs["model_version"] == r["model_version"]).sum()
        for q, v in [(0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])]:
            assert v in set(scores)
            assert (scores < v).sum() <= q * n + 0.01 * n
            assert (scores <= v).sum() >= q * n - 0.01 * n


def test_binned_auc_close_to_exact(spark, medium):
    binned = index.roc_auc_binned(spark, medium).first()
    exact = index.roc_auc(spark, medium).first()
    assert (binned["positives"], binned["negatives"]) == (exact["positives"], exact["negatives"])
    assert abs(binned["auc"] - exact["auc"]) <= 0.01
