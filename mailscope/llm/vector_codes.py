"""Compress vectors to short codes with one small codebook for each part of the vector.

Vectors become whole numbers first, so distances, means and ties are exact. The nearest
codebook entry is found with a geometric near-neighbour access tree: some entries are
split points, the others hang below the nearest of them, and for each split point and
each group the least and greatest distance is stored. A group that the triangle
inequality rules out is skipped whole. Square roots are rounded so that nothing is ruled
out by mistake; what remains is compared in whole numbers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.sources.tables import read_table

PARTS, ENTRIES, ROUNDS, SCALE = 8, 16, 6, 4096
# Rows of a table of sums up to which it is broadcast.
BROADCAST_ROWS = 1_000_000
SPLITS = 4
# More than the relative error of a distance computed in floating point.
_ROUNDING = 1e-12


class Node(NamedTuple):
    """Split points of a group of entries, the groups below them, and the distance range from each split to each group."""

    splits: np.ndarray
    groups: list[Node | None]
    least: np.ndarray
    greatest: np.ndarray


def _squared(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Squared distance of every point to every entry, in whole numbers."""
    return np.stack([((points - entry) ** 2).sum(axis=1) for entry in entries], axis=1)


def build_tree(entries: np.ndarray, members: np.ndarray | None = None) -> Node:
    """A tree over the rows of ``entries``. Split points are chosen far from each other."""
    members = np.arange(len(entries)) if members is None else members
    gaps = _squared(entries[members], entries[members])
    splits = [0]
    while len(splits) < min(SPLITS, len(members)):
        far = gaps[:, splits].min(axis=1)
        far[splits] = -1
        splits.append(int(far.argmax()))
    rest = np.setdiff1d(np.arange(len(members)), splits)
    home = gaps[np.ix_(rest, splits)].argmin(axis=1)
    below = [rest[home == i] for i in range(len(splits))]
    away = np.sqrt(gaps[splits].astype(float))
    return Node(members[splits], [build_tree(entries, members[group]) if len(group) else None for group in below],
                np.array([[away[i, g].min(initial=np.inf) for g in below] for i in range(len(splits))]) * (1 - _ROUNDING),
                np.array([[away[i, g].max(initial=0) for g in below] for i in range(len(splits))]) * (1 + _ROUNDING))


def nearest(points: np.ndarray, entries: np.ndarray, tree: Node) -> tuple[np.ndarray, np.ndarray]:
    """Index of the nearest entry of each point, the lowest among equals, and the squared distance."""
    best = np.full(len(points), np.iinfo(np.int64).max)
    found = np.full(len(points), len(entries))

    def visit(node: Node, rows: np.ndarray) -> None:
        gaps = _squared(points[rows], entries[node.splits])
        for entry, gap in zip(node.splits, gaps.T):
            closer = (gap < best[rows]) | ((gap == best[rows]) & (entry < found[rows]))
            best[rows[closer]], found[rows[closer]] = gap[closer], entry
        away = np.sqrt(gaps.astype(float))
        for i, group in enumerate(node.groups):
            if group is not None:
                reach = np.sqrt(best[rows].astype(float))[:, None] * (1 + _ROUNDING)
                # Strictly farther than the best so far, so that equals are still compared.
                too_far = (away * (1 - _ROUNDING) - node.greatest[:, i] > reach) | (node.least[:, i] - away * (1 + _ROUNDING) > reach)
                near = rows[~too_far.any(axis=1)]
                if len(near):
                    visit(group, near)

    if len(points) and len(entries):
        visit(tree, np.arange(len(points)))
    return found, best


def _whole(column: pa.Array, parts: int, scale: int) -> np.ndarray:
    """Vectors as whole numbers, cut into parts: rows, parts, components."""
    flat = np.floor(column.flatten().to_numpy(zero_copy_only=False).astype(float) * scale)
    width = len(flat) // max(len(column), 1)
    # Farther out, the sum of squared distances would not fit a long.
    limit = isqrt((1 << 62) // max(width, 1)) // 2
    return np.clip(flat, -limit, limit).astype(np.int64).reshape(len(column), parts, -1)


def _summed(codebooks: np.ndarray, parts: int, scale: int) -> Callable:
    """Number and component sums of the vector parts next to each entry, one row for each task and entry."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(book) for book in codebooks]
        sums, counts = np.zeros_like(codebooks), np.zeros(codebooks.shape[:2], np.int64)
        for batch in filter(len, batches):
            points = _whole(batch.column("vector"), parts, scale)
            for part, (book, tree) in enumerate(zip(codebooks, trees)):
                at, _ = nearest(points[:, part], book, tree)
                np.add.at(sums[part], at, points[:, part])
                counts[part] += np.bincount(at, minlength=len(book))
        part, entry = np.nonzero(counts)
        yield pa.RecordBatch.from_pydict({"part": pa.array(part, pa.int32()), "entry": pa.array(entry, pa.int32()),
                                          "n": pa.array(counts[part, entry]),
                                          "sums": pa.array(list(sums[part, entry]), pa.list_(pa.int64()))})

    return run


def _coded(codebooks: np.ndarray, parts: int, scale: int) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = [build_tree(book) for book in codebooks if len(book)]
        for batch in filter(len, batches):
            points = _whole(batch.column("vector"), parts, scale)
            found = [nearest(points[:, i], book, tree) for i, (book, tree) in enumerate(zip(codebooks, trees))]
            codes = np.stack([at for at, _ in found], axis=1).astype(np.uint8)
            yield pa.RecordBatch.from_arrays(
                [*[batch.column(c) for c in batch.schema.names if c != "vector"], pa.array([row.tobytes().hex() for row in codes], pa.string()),
                 pa.array(sum(gap for _, gap in found))], [*[c for c in batch.schema.names if c != "vector"], "code", "error"])

    return run


def _usable(vectors: DataFrame, vector_column: str) -> DataFrame:
    finite = F.forall(vector_column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    return vectors.where(finite & (F.size(vector_column) > 0))


def train_codebooks(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", parts: int = PARTS,
                    entries: int = ENTRIES, rounds: int = ROUNDS, scale: int = SCALE) -> np.ndarray:
    """Codebooks after ``rounds`` of assignment and averaging: parts, entries, components.

    They start as the parts of the ``entries`` vectors with the smallest ids. An entry
    becomes the floor of its parts' mean; one without parts stays. Each round reads all
    vectors and returns one row for each entry and component to the driver.
    """
    kept = _usable(vectors, vector_column).select(F.col(id_column).alias("id"), F.col(vector_column).alias("vector"))
    first = kept.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).select("vector").toArrow()["vector"].combine_chunks()
    if not len(first):
        return np.zeros((parts, 0, 0), np.int64)
    codebooks = _whole(first, parts, scale).transpose(1, 0, 2).copy()
    for _ in range(rounds):
        rows = (kept.select("vector").mapInArrow(_summed(codebooks, parts, scale), "part int, entry int, n long, sums array<long>")
                .select("part", "entry", "n", F.posexplode("sums").alias("at", "total"))
                .groupBy("part", "entry", "at").agg(F.sum(F.col("total").cast("decimal(38,0)")), F.sum("n")).collect())
        for part, entry, at, total, n in rows:
            codebooks[part, entry, at] = int(total) // n
    return codebooks


def encode_vectors(vectors: DataFrame, codebooks: np.ndarray, vector_column: str = "embedding", scale: int = SCALE) -> DataFrame:
    """The other columns of ``vectors`` with ``code``, two hex digits for each part, and ``error``, the squared distance.

    Rows whose vector is null or empty, or holds a null or a number that is not finite,
    are left out. All vectors need the length of those that the codebooks come from.
    Columns named ``code`` or ``error`` are replaced.
    """
    others = [F.col(c) for c in vectors.columns if c not in (vector_column, "code", "error")]
    kept = _usable(vectors, vector_column).select(*others, F.col(vector_column).alias("vector"))
    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in kept.schema if f.name != "vector")
    return kept.mapInArrow(_coded(codebooks, len(codebooks), scale), f"{kinds}, code string, error long")


def with_label_error(coded: DataFrame, label: str = "label") -> DataFrame:
    """``label_error``, the error summed over all rows with the same label; nulls are one label."""
    sums = coded.groupBy(F.col(label).alias("label_")).agg(F.sum("error").alias("label_error"))
    few = sums.count() <= BROADCAST_ROWS
    return coded.join(F.broadcast(sums) if few else sums, F.col(label).eqNullSafe(F.col("label_")), "left").drop("label_")


def codebook_digest(codebooks: np.ndarray) -> Column:
    """SHA-256 of all components by part, entry and position, in decimal and joined by commas."""
    return F.lit(hashlib.sha256(",".join(map(str, codebooks.ravel().tolist())).encode()).hexdigest())


def embedding_codes(spark: SparkSession, base: str) -> DataFrame:
    """Codes of all embeddings: 8 parts with 16 entries each, the error of each vector and of its label."""
    vectors = read_table(spark, base, "embeddings").select("vec_id", "embedding", "label")
    codebooks = train_codebooks(vectors)
    return with_label_error(encode_vectors(vectors, codebooks)).select(
        "vec_id", "code", "error", "label_error", codebook_digest(codebooks).alias("codebooks_sha256"))
