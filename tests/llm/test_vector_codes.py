"""Vector codes against a plain search of all entries."""

import hashlib
import math

import numpy as np

from mailscope.llm.vector_codes import (build_tree, codebook_digest, embedding_codes, encode_vectors, nearest, train_codebooks,
                                        with_label_error)


def plain(rows, parts, entries, rounds):
    """Codes, errors and codebooks, computed one vector at a time."""
    kept = sorted((i, [math.floor(4096 * x) for x in v], label) for i, v, label in rows
                  if v and all(x is not None and math.isfinite(x) for x in v))
    width = len(kept[0][1]) // parts
    cut = [[v[p * width:(p + 1) * width] for p in range(parts)] for _, v, _ in kept]
    books = [[v[p] for v in cut[:entries]] for p in range(parts)]

    def closest(x, book):
        return min((sum((a - b) ** 2 for a, b in zip(x, entry)), at) for at, entry in enumerate(book))

    for _ in range(rounds):
        for p in range(parts):
            homes = [closest(v[p], books[p])[1] for v in cut]
            for at in range(len(books[p])):
                mine = [v[p] for v, home in zip(cut, homes) if home == at]
                if mine:
                    books[p][at] = [sum(x) // len(mine) for x in zip(*mine)]
    found = {}
    for (i, _, label), v in zip(kept, cut):
        gaps = [closest(x, book) for x, book in zip(v, books)]
        found[i] = ("".join(f"{at:02x}" for _, at in gaps), sum(gap for gap, _ in gaps), label)
    return found, hashlib.sha256(",".join(str(x) for book in books for entry in book for x in entry).encode()).hexdigest()


def test_tree_finds_the_nearest_entry_and_the_lowest_of_equals():
    random = np.random.default_rng(5)
    for size in (1, 2, 5, 16, 40):
        entries = random.integers(-3, 4, (size, 3))  # many ties and repeated entries
        points = random.integers(-4, 5, (500, 3))
        at, gap = nearest(points, entries, build_tree(entries))
        gaps = ((points[:, None] - entries[None]) ** 2).sum(axis=2)
        assert (at == gaps.argmin(axis=1)).all() and (gap == gaps.min(axis=1)).all()


def test_codes_equal_plain_search(spark):
    random = np.random.default_rng(6)
    rows = [(i, [float(x) for x in random.normal(size=8).round(1)], int(i % 3) if i % 5 else None) for i in range(120)]
    rows += [(200, rows[3][1], 1), (201, None, 1), (202, [], 1), (203, [1.0, None] * 4, 2), (204, [float("nan")] * 8, 0), (205, [float("-inf")] * 8, 0)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(5)
    rows = [(i, v and [x if x is None else float(np.float32(x)) for x in v], label) for i, v, label in rows]
    codebooks = train_codebooks(vectors, parts=4, entries=7, rounds=3)
    got = with_label_error(encode_vectors(vectors, codebooks)).withColumn("books", codebook_digest(codebooks)).collect()
    expected, books = plain(rows, 4, 7, 3)
    assert {r["vec_id"]: (r["code"], r["error"], r["label"]) for r in got} == expected
    totals = {}
    for _, error, label in expected.values():
        totals[label] = totals.get(label, 0) + error
    assert all(r["label_error"] == totals[r["label"]] and r["books"] == books for r in got)


def test_empty_table_gives_no_codes(spark):
    none = spark.createDataFrame([(1, None, 2, "x")], "vec_id long, embedding array<float>, label int, code string")
    assert with_label_error(encode_vectors(none, train_codebooks(none))).collect() == []


def test_stored_embeddings(spark, odd):
    rows = spark.read.parquet(f"{odd}/embeddings.parquet").select("vec_id", "embedding", "label").collect()
    expected, books = plain([tuple(r) for r in rows], 8, 16, 6)
    got = embedding_codes(spark, odd).collect()
    assert {r["vec_id"]: (r["code"], r["error"]) for r in got} == {i: x[:2] for i, x in expected.items()}
    assert {r["codebooks_sha256"] for r in got} == {books}
