"""Quality scores of documents from a factorisation machine.

Features are hashed words, statistics of the text's form and numeric metadata. Each
feature has a weight and a short vector, and the product of two vectors is the weight
of that pair. With sums and sums of squares, all pairs of a text are added up in time
linear in its features.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.quality_rules import sample_labels
from mailscope.llm.statistics import RATIOS, counts, ratios
from mailscope.llm.words import chunks, words
from mailscope.sources.tables import read_table

# Labelled documents that the model learns from. Their features fit in the driver's memory (about 3 kB each).
SAMPLE = 6_000
ACCEPT_FROM = 0.7
BUCKETS = 1 << 14
RANK = 8
_STEPS = np.linspace(0, 1, 9)


class Rows(NamedTuple):
    """Sparse rows: features ``index[bounds[i]:bounds[i + 1]]`` of row i, with their values."""

    index: np.ndarray
    value: np.ndarray
    bounds: np.ndarray


class Machine(NamedTuple):
    start: float
    weight: np.ndarray
    factors: np.ndarray
    low: np.ndarray
    high: np.ndarray


def hashed_words(hashes: np.ndarray, bounds: np.ndarray) -> Rows:
    """Words of each text by hash bucket; the values of a text have a length of 1."""
    n = len(bounds) - 1
    bucket = (hashes >> np.uint64(50)).astype(np.int64)
    keys, times = np.unique(np.repeat(np.arange(n), np.diff(bounds)) * BUCKETS + bucket, return_counts=True)
    of, value = keys // BUCKETS, np.log1p(times)
    length = np.sqrt(np.bincount(of, value**2, n))
    return Rows(keys % BUCKETS, value / length[of], np.searchsorted(of, np.arange(n + 1)))


def _with_form(found: Rows, form: np.ndarray, low: np.ndarray, high: np.ndarray) -> Rows:
    """Add a feature for the range, between ``low`` and ``high``, in which each statistic lies."""
    n, columns = form.shape
    place = np.clip((form - low) / np.maximum(high - low, 1e-9), 0, 1)
    step = np.searchsorted(_STEPS, place.ravel(), "right").reshape(n, columns)
    index = BUCKETS + np.arange(columns) * (len(_STEPS) + 1) + step
    at = np.repeat(found.bounds[1:], columns)
    return Rows(np.insert(found.index, at, index.ravel()), np.insert(found.value, at, columns**-0.5),
                found.bounds + columns * np.arange(n + 1))


def _sum(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values, bounds[:-1], axis=0)  # each row has features


def predict(machine: Machine, rows: Rows) -> tuple[np.ndarray, np.ndarray]:
    """Log-odds of class 1, and the sums of the factors that the gradient needs."""
    scaled = machine.factors[rows.index] * rows.value[:, None]
    sums = _sum(scaled, rows.bounds)
    pairs = (sums**2 - _sum(scaled**2, rows.bounds)).sum(axis=1) / 2
    return machine.start + _sum(machine.weight[rows.index] * rows.value, rows.bounds) + pairs, sums


def train(found: Rows, form: np.ndarray, labels: np.ndarray, rounds: int = 12, steps: int = 600, batch: int = 128, rate: float = 0.1,
          decay: float = 1e-5) -> Machine:
    """Fit a machine to 0/1 labels by gradient steps over small batches; reruns give the same machine.

    It goes over the rows ``rounds`` times, or more often until it has taken ``steps`` steps.
    Without rows, or with one class only, the machine scores the share of class 1,
    kept off 0 and 1; without rows it scores 0.5.
    """
    draw = np.random.default_rng(7)
    width = BUCKETS + form.shape[1] * (len(_STEPS) + 1)
    share = (labels.sum() + 1) / (len(labels) + 2)
    low, high = (np.quantile(form, q, axis=0) if len(form) else np.zeros(form.shape[1]) for q in (0.01, 0.99))
    start, weight, factors = np.log(share / (1 - share)), np.zeros(width), np.zeros((width, RANK))
    if len(np.unique(labels)) > 1:
        rows = _with_form(found, form, low, high)
        factors = draw.normal(0, 0.05, (width, RANK))
        seen_w, seen_f = np.full(width, 1e-3), np.full((width, RANK), 1e-3)
        for _ in range(max(rounds, steps * batch // max(batch, len(labels)))):
            order = draw.permutation(len(labels))
            for some in (order[i:i + batch] for i in range(0, len(order), batch)):
                size = np.diff(rows.bounds)[some]
                bounds = np.concatenate(([0], np.cumsum(size)))
                at = np.arange(bounds[-1]) + np.repeat(rows.bounds[some] - bounds[:-1], size)
                part = Rows(rows.index[at], rows.value[at], bounds)
                odds, sums = predict(Machine(start, weight, factors, low, high), part)
                error = np.repeat(1 / (1 + np.exp(-odds)) - labels[some], size) / len(some)
                used, inverse = np.unique(part.index, return_inverse=True)
                value = part.value[:, None]
                steps = value * (np.repeat(sums, size, axis=0) - factors[part.index] * value) * error[:, None]
                for known, seen, slope in (
                        (weight, seen_w, np.bincount(inverse, error * part.value)),
                        (factors, seen_f, np.column_stack([np.bincount(inverse, steps[:, k]) for k in range(RANK)]))):
                    slope = slope + decay * known[used]
                    seen[used] += slope**2
                    known[used] -= rate * slope / np.sqrt(seen[used])
    return Machine(float(start), weight, factors, low, high)


def _features(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, Rows, np.ndarray]]:
    extra = [batch.column(i).to_numpy(zero_copy_only=False).astype(float)
             for i, name in enumerate(batch.schema.names) if name.startswith("meta_")]
    for chunk in chunks(batch.column("text")):
        found = words(chunk)
        at = slice(chunk.first, chunk.first + len(chunk.texts) - 1)
        form = np.column_stack([ratios(counts(chunk, found)), *[np.log1p(np.maximum(np.nan_to_num(x[at]), 0)) for x in extra]])
        yield batch.slice(at.start, at.stop - at.start), hashed_words(found.hashes, found.bounds), form


def _collector(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, rows, form in _features(batch):
            lists = [pa.ListArray.from_arrays(pa.array(rows.bounds.astype(np.int32)), pa.array(x))
                     for x in (rows.index.astype(np.int32), rows.value.astype(np.float32))]
            yield pa.RecordBatch.from_arrays([part.column("label"), *lists, pa.array(list(form))],
                                             ["label", "index", "value", "form"])


def _scorer(machine: Machine) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, rows, form in _features(batch):
                odds, _ = predict(machine, _with_form(rows, form, machine.low, machine.high))
                yield pa.RecordBatch.from_arrays([part.column("doc"), pa.array(1 / (1 + np.exp(-odds)))], ["doc", "score"])

    return run


def score_quality(docs: DataFrame, labels: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  label_column: str = "quality", metadata: tuple[str, ...] = ("n_chars",),
                  sample: int = SAMPLE) -> DataFrame:
    """Score each text between 0 and 1; higher means that label 1 is likelier.

    The machine learns from about ``sample`` of the given labels. ``metadata`` names
    numeric columns that are features too; one that ``docs`` lacks is left out, and a
    null counts as 0. Null, empty and blank texts are scored by their form. Returns
    ``doc`` and ``score``, one row for each row of ``docs``.
    """
    extra = [F.col(c).cast("double").alias(f"meta_{i}") for i, c in enumerate(metadata) if c in docs.columns]
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"), *extra)
    chosen = F.broadcast(sample_labels(labels, id_column, label_column, sample))
    table = (texts.join(chosen, F.col("doc") == F.col("labelled")).orderBy("doc").drop("doc", "labelled")
             .mapInArrow(_collector, "label int, index array<int>, value array<float>, form array<double>").toArrow())
    index, value = (np.concatenate([x.flatten().to_numpy() for x in table[c].chunks] or [np.zeros(0)])
                    for c in ("index", "value"))
    size = np.concatenate([np.diff(x.offsets.to_numpy()) for x in table["index"].chunks] or [np.zeros(0, int)])
    form = np.array(table["form"].to_pylist(), float).reshape(table.num_rows, len(RATIOS) + len(extra))
    machine = train(Rows(index.astype(int), value, np.concatenate(([0], np.cumsum(size)))), form,
                    table["label"].to_numpy().astype(float))
    return texts.mapInArrow(_scorer(machine), f"doc {docs.schema[id_column].dataType.simpleString()}, score double")


def held_out(doc: str = "doc_id") -> Column:
    """The fourth of all documents whose labels are kept for testing."""
    return F.pmod(F.crc32(F.col(doc).cast("string").cast("binary")), F.lit(4)) == 2


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Quality of every document, learned from the labels that are not held out."""
    labels = read_table(spark, base, "labels").where(~held_out())
    scored = score_quality(read_table(spark, base, "documents"), labels).withColumnRenamed("doc", "doc_id")
    return scored.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= ACCEPT_FROM).cast("int").alias("predicted"))
