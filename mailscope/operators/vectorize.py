"""Text vectorization for the two model recipes.

*Hashed recipe*: lower-case, split at single white-space characters, drop
Spark's English stop words, count tokens in 300 MurmurHash3 buckets and weight
them by ``ln((N+1)/(df+1))``.

*Vocabulary recipe*: terms are runs of two or more word characters; the
vocabulary is the most frequent terms (optionally within document-frequency
bounds); weights are ``count * (ln((N+1)/(df+1)) + 1)``, L2-normalized.

Vocabulary statistics are distributed aggregations with map-side combining;
only the final top terms (a bounded list) reach the driver to build the
vectorizer.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import (CountVectorizerModel, ElementwiseProduct, HashingTF, IDF,
                                Normalizer, StopWordsRemover, Tokenizer)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import Vectors
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailscope.functions.patterns import WORD_TERM

NUM_BUCKETS = 300
VOCAB_SIZE = 300


def english_stop_words() -> list[str]:
    """Spark's default English stop-word list (181 words)."""
    return StopWordsRemover.loadDefaultStopWords("english")


# ---- hashed recipe -------------------------------------------------------

def hashed_text_stages(field: str, num_features: int = NUM_BUCKETS, with_idf: bool = True) -> list:
    """Tokenizer, stop-word remover, hashing TF and IDF for one text column."""
    stages = [
        Tokenizer(inputCol=field, outputCol=f"{field}_tokens"),
        StopWordsRemover(inputCol=f"{field}_tokens", outputCol=f"{field}_clean", locale="en_US"),
        HashingTF(inputCol=f"{field}_clean", outputCol=f"{field}_tf", numFeatures=num_features),
    ]
    if with_idf:
        stages.append(IDF(inputCol=f"{field}_tf", outputCol=f"{field}_tfidf", minDocFreq=0))
    return stages


def tokens_and_kept(df: DataFrame, field: str) -> DataFrame:
    """Adds ``{field}_tokens`` and ``{field}_clean`` (stop words removed)."""
    stages = hashed_text_stages(field, with_idf=False)[:2]
    return PipelineModel(stages).transform(df)


def term_counts(df: DataFrame, field: str, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Adds ``{field}_tf``: kept-token counts per hash bucket."""
    stages = hashed_text_stages(field, num_features, with_idf=False)
    return PipelineModel(stages).transform(df)


def nonzero_buckets(vector_col: str, num_features: int = NUM_BUCKETS) -> Column:
    """Array of (bucket, count) structs for the non-zero slots of a count vector."""
    arr = vector_to_array(F.col(vector_col))
    slots = F.transform(arr, lambda v, i: F.struct(i.alias("bucket"), v.alias("count")))
    return F.filter(slots, lambda s: s["count"] > 0)


def bucket_document_frequency(tf: DataFrame, field: str, num_features: int = NUM_BUCKETS) -> DataFrame:
    """Per bucket: documents with at least one kept token there, and the IDF weight.

    All buckets 0..num_features-1 appear. One pass over the count vectors fits the
    weights; only these few rows come back.
    """
    if tf.isEmpty():
        found = [(0, 0.0)] * num_features
    else:
        model = IDF(inputCol=f"{field}_tf", outputCol=f"{field}_tfidf").fit(tf)
        found = list(zip(model.docFreq, model.idf.toArray()))
    rows = [(field, bucket, int(df), float(idf)) for bucket, (df, idf) in enumerate(found)]
    return tf.sparkSession.createDataFrame(rows, "field string, bucket int, df long, idf double")


# ---- vocabulary recipe ---------------------------------------------------

def all_terms(col: Column, lower: bool) -> Column:
    """Runs of two or more word characters, optionally lower-cased."""
    text = F.lower(col) if lower else col
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_TERM), 0)


def word_terms(col: Column, lower: bool, stop_words: list[str] | None = None) -> Column:
    """``all_terms`` minus stop words.

    Stop words are compared exactly, so with ``lower=False`` ``The`` is kept.
    """
    stops = F.array(*[F.lit(w) for w in (stop_words if stop_words is not None else english_stop_words())])
    return F.filter(all_terms(col, lower), lambda t: ~F.array_contains(stops, t))


def fit_vocabulary(docs: DataFrame, terms_col: str, top: int = VOCAB_SIZE,
                   min_df: float | None = None, max_df: float | None = None) -> DataFrame:
    """The ``top`` terms by total count (ties by term) but for stop words, with df and smoothed IDF.

    Stop words are dropped after counting, once for each distinct term.

    ``min_df`` and ``max_df`` are inclusive shares of the document count,
    applied before the top-k cut. Returns ``term, rank, total, df, idf``.
    """
    # one linear explode per document: every occurrence adds to the total, and
    # each distinct term of the document adds one to its document frequency
    terms = F.col(terms_col)
    marks = F.concat(F.transform(terms, lambda t: F.struct(t.alias("term"), F.lit(1).alias("occ"), F.lit(0).alias("doc"))),
                     F.transform(F.array_distinct(terms),
                                 lambda t: F.struct(t.alias("term"), F.lit(0).alias("occ"), F.lit(1).alias("doc"))))
    per_doc = docs.select(F.explode(marks).alias("m")).select("m.*")
    stats = per_doc.groupBy("term").agg(F.sum("occ").cast("long").alias("total"),
                                        F.sum("doc").cast("long").alias("df"))
    n_docs = docs.agg(F.count(F.lit(1)).alias("n_docs"))
    stats = stats.where(~F.col("term").isin(english_stop_words()))
    stats = stats.crossJoin(F.broadcast(n_docs))
    if min_df is not None:
        stats = stats.where(F.col("df") >= F.col("n_docs") * F.lit(float(min_df)))
    if max_df is not None:
        stats = stats.where(F.col("df") <= F.col("n_docs") * F.lit(float(max_df)))
    top_terms = stats.orderBy(F.desc("total"), F.asc("term")).limit(top)
    ranked = Window.orderBy(F.desc("total"), F.asc("term"))
    return top_terms.select(
        "term", F.row_number().over(ranked).alias("rank"), "total", "df",
        (F.ln((F.col("n_docs") + 1) / (F.col("df") + 1)) + 1).alias("idf"))


def vocabulary_stages(vocab_rows: list, terms_col: str, output_col: str) -> list:
    """Vectorizer stages for a fitted vocabulary: counts, IDF weights, L2 norm."""
    ordered = sorted(vocab_rows, key=lambda r: r["rank"])
    terms = [r["term"] for r in ordered]
    weights = [float(r["idf"]) for r in ordered]
    if not terms:
        terms, weights = ["\u0000"], [0.0]
    return [
        CountVectorizerModel.from_vocabulary(terms, inputCol=terms_col, outputCol=f"{output_col}_counts"),
        ElementwiseProduct(scalingVec=Vectors.dense(weights), inputCol=f"{output_col}_counts",
                           outputCol=f"{output_col}_raw"),
        Normalizer(p=2.0, inputCol=f"{output_col}_raw", outputCol=output_col),
    ]

