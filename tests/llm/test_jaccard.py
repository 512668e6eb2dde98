"""Near-duplicate groups against a comparison of all pairs."""

import random
import re

import pytest

from mailscope.llm import jaccard
from mailscope.llm.graph import connected
from mailscope.llm.jaccard import near_duplicates
from mailscope.session import freed_shuffles


def shingles(text, n):
    found = re.findall(r"[^ \t\n\v\f\r]+", "".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))
    return {tuple(found[i:i + n]) for i in range(max(1, len(found) - n + 1))} if found else set()


def brute_force(rows, n, percent):
    sets = {i: shingles(text, n) for i, text in rows}
    root, links = {i: i for i in sets}, dict.fromkeys(sets, 0)

    def top(i):
        while root[i] != i:
            i = root[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                links[a] += 1
                links[b] += 1
                low, high = sorted((top(a), top(b)))
                root[high] = low
    return {(i, len(sets[i]), top(i), links[i]) for i in sets}


def families(seed=1):
    """Groups of texts with one to many changed words, exact copies, short, empty and null texts."""
    draw = random.Random(seed)
    texts = []
    for _ in range(12):
        base = [f"w{draw.randrange(400)}" for _ in range(draw.choice([5, 40, 90, 200]))]
        for _ in range(draw.choice([1, 3, 12])):
            words = list(base)
            for _ in range(draw.choice([0, 0, 1, 1, 2, 3, 6])):
                words[draw.randrange(len(words))] = f"x{draw.randrange(9999)}"
            texts.append(" ".join(words))
    texts += ["", None, " \n\t", "One", "one", "one two", "One  Two\n", "É é", "é é", "one two three", "one two three four"]
    draw.shuffle(texts)
    return list(enumerate(texts))


@pytest.mark.parametrize("n, percent, region_size", [(3, 90, 4_000_000), (5, 80, 500)])
def test_groups_equal_all_pairs(spark, n, percent, region_size):
    rows = families()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    found = near_duplicates(docs, n=n, percent=percent, region_size=region_size)
    assert {tuple(r) for r in found.collect()} == brute_force(rows, n, percent)


def test_odd_rows(spark):
    rows = [(1, "a b c d", 5), (1, "a b c d", 5), (None, "a b c d", 5), (2, "A B C D", 6), (3, None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, family long")
    found = sorted(near_duplicates(docs).select("doc_id", "component_id").collect(), key=str)
    assert [tuple(r) for r in found] == [(1, 1), (1, 1), (2, 1), (3, 3), (None, None)]
    assert near_duplicates(docs.limit(0)).collect() == []


def test_components_of_a_long_path(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, 90), (90, 95), (7, 7)]
    found = connected(spark.createDataFrame(edges, "a long, b long"))
    assert {tuple(r) for r in found.collect()} == {(i, 0) for i in range(41)} | {(90, 90), (95, 90), (100, 90)}


def test_near_copies_give_few_edges(spark, monkeypatch):
    """Copies of one made-up text, each with a few changed words, have many word ranges in common."""
    draw, found = random.Random(2), []
    base, rows = [f"w{i}" for i in range(200)], []
    for i in range(80):
        words = list(base)
        for _ in range(2):
            words[draw.randrange(len(words))] = f"x{draw.randrange(9999)}"
        rows.append((i, " ".join(words)))
    monkeypatch.setattr(jaccard, "connected", lambda edges: found.append(edges.distinct().count()) or connected(edges))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert {r["component_id"] for r in near_duplicates(docs, n=5, percent=80).collect()} == {0}
    assert found[0] < 2 * len(rows)


def test_finished_jobs_free_their_shuffle_files(spark, tmp_path):
    setting, before = "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "false"
    spark.conf.set(setting, before)
    with freed_shuffles(spark):
        assert spark.conf.get(setting) == "true"
        spark.range(100).repartition(3).write.parquet(f"{tmp_path}/rows")
    assert spark.conf.get(setting) == before and spark.read.parquet(f"{tmp_path}/rows").count() == 100


def test_texts_are_split_into_words_once_to_find_families(spark, monkeypatch):
    kinds, hashed = [], jaccard._hashed
    monkeypatch.setattr(jaccard, "_hashed", lambda texts, n, percent, kind, *more: kinds.append(kind) or hashed(texts, n, percent, kind, *more))
    # texts invented for the test: copies, an id that is missing or comes twice, and nothing at all
    rows = [(1, "a b c d"), (2, "a b c d"), (None, "a b c d"), (3, None), (3, "x y z"), (4, "")]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(str, map(tuple, found.collect()))) == sorted(map(str, [
        (1, 2, 1, 1), (2, 2, 1, 1), (None, 2, None, 0), (3, 0, 3, 0), (3, 1, 3, 0), (4, 0, 4, 0)]))
    assert kinds == ["prints", "sets"]
