"""Vocabularies checked against a plain Python count over the stored corpus."""

import math
from collections import Counter

import pandas as pd
import pytest
import regex

from mailscope.operators.vectorize import english_stop_words
from mailscope.plans import corpus

TERM = regex.compile(r"[\p{L}\p{Nd}_]{2,}")


def usable_frame(base):
    lm = pd.read_parquet(f"{base}/labelled_mail.parquet")
    lab = pd.to_numeric(lm["label"].str.strip(), errors="coerce")
    return lm[lab.isin([0.0, 1.0])]


def brute_vocabulary(texts, lower, min_df=None, max_df=None, top=300):
    stops = set(english_stop_words())
    total, df = Counter(), Counter()
    for t in texts:
        terms = [w for w in TERM.findall(t.lower() if lower else t) if w not in stops]
        total.update(terms)
        df.update(set(terms))
    n = len(texts)
    keep = [w for w in total if (min_df is None or df[w] >= min_df * n) and (max_df is None or df[w] <= max_df * n)]
    keep.sort(key=lambda w: (-total[w], w.encode("utf-8")))
    return {w: (i + 1, total[w], df[w], math.log((n + 1) / (df[w] + 1)) + 1) for i, w in enumerate(keep[:top])}


def spark_vocabulary(df):
    return {r["term"]: (r["rank"], r["total"], r["df"], r["idf"]) for r in df.collect()}


def same(got, want):
    assert set(got) == set(want)
    for term, (rank, total, dfc, idf) in want.items():
        g = got[term]
        assert (g[0], g[1], g[2]) == (rank, total, dfc) and abs(g[3] - idf) < 1e-9, term


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_subject_vocabulary(spark, request, folder):
    base = request.getfixturevalue(folder)
    texts = usable_frame(base)["subject"].fillna("").tolist()
    same(spark_vocabulary(corpus.subject_vocabulary(spark, base)), brute_vocabulary(texts, lower=True))


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_body_vocabulary(spark, request, folder):
    base = request.getfixturevalue(folder)
    texts = [b[:1000] for b in usable_frame(base)["body"].fillna("").tolist()]
    same(spark_vocabulary(corpus.body_vocabulary(spark, base)),
         brute_vocabulary(texts, lower=False, min_df=0.02, max_df=0.90))
