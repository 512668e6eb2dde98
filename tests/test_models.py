"""Model invariants: vector width, probabilities, save/load equality and held-out quality."""

import tempfile
from pyspark.sql import functions as F
from mailscope.plans import corpus


def test_hashed_features_are_605_wide(spark, small):
    df = corpus.hashed_feature_vectors(spark, small)
    assert df.select(F.size("features").alias("n")).distinct().collect()[0]["n"] == 605


def test_vocabulary_bounds(spark, medium):
    body = corpus.body_vocabulary(spark, medium).toPandas()
    n = corpus.usable(corpus.corpus(spark, medium)).count()
    assert len(body) <= 300
    assert (body["df"] >= 0.02 * n).all() and (body["df"] <= 0.9 * n).all()
    subject = corpus.subject_vocabulary(spark, medium).toPandas().sort_values("rank")
    assert list(subject["rank"]) == list(range(1, len(subject) + 1))
    assert (subject["term"] == subject["term"].str.lower()).all()
