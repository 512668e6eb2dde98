"""Find and remove benchmark passages in training documents.

All runs of 13 words of the benchmark (a shorter item is one run) are hashed into a
table that is broadcast to the scan of the documents. Matching hashes are verified
word by word. Documents never leave their partition; only the hits do.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.session import cut_lineage
from mailscope.sources.tables import read_table

WINDOW = 13
# A document is contaminated if at least this percentage of its words is inside benchmark passages.
PERCENT = 5
# Windows of the benchmark up to which they are broadcast. Beyond that, hashes are joined by shuffling them.
BROADCAST_ROWS = 1_000_000

# Words are digits, ASCII letters and everything outside ASCII; this is what stands between them.
_GAP = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]"
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _words(text: Column) -> Column:
    """Words with A-Z in lower case. Other letters keep their case, which ``lower`` would change."""
    return F.array_remove(F.split(F.translate(text, _UPPER, _LOWER), f"{_GAP}+"), "")


def _runs(words: str, length: Column | int, first: Column | int = 1, step: int = 1) -> Column:
    """Position and hash of runs of ``length`` words."""
    last = F.size(words) - length + 1
    numbers = F.when(last >= first, F.sequence(F.lit(first), last, F.lit(step))).otherwise(F.array().cast("array<int>"))
    return F.transform(numbers, lambda i: F.struct(
        i.alias("at"), F.lit(length).alias("length"), F.xxhash64(F.slice(words, i, length)).alias("hash")))


def _seed(length: int) -> tuple[int, int]:
    """Length and step of seeds: each run of ``length`` words has a whole seed that starts at a multiple of the step."""
    short = (length + 1) // 2
    return short, length - short + 1


def benchmark_windows(benchmark: DataFrame, id_column: str = "item_id", text_column: str = "text",
                      window: int = WINDOW) -> DataFrame:
    """Distinct word runs of the benchmark, with the ids of the items that have them."""
    words = benchmark.select(F.col(id_column).cast("string").alias("item"), _words(F.col(text_column)).alias("words"))
    length = F.least(F.size("words"), F.lit(window))
    return (words.where(F.size("words") > 0).withColumn("length", length)
            .select("item", "length", F.explode(F.transform(
                F.sequence(F.lit(1), F.size("words") - F.col("length") + 1),
                lambda i: F.slice("words", i, F.col("length")))).alias("run"))
            .groupBy("run", "length").agg(F.collect_set("item").alias("items"))
            .withColumn("hash", F.xxhash64("run")))


def _small(df: DataFrame) -> DataFrame:
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _scan(docs: DataFrame, known: DataFrame, lengths: list[int], id_column: str, text_column: str) -> DataFrame:
    """Number of words of each document, and whether it has a seed of a benchmark window.

    Documents are looked at every few words only, and the benchmark at every word.
    """
    seeds = known.where("false").select("hash")
    for length in lengths:
        part = _runs("run", _seed(length)[0])
        seeds = seeds.union(known.where(F.col("length") == length).select(F.explode(part).alias("x")).select("x.hash"))
    text = F.col(text_column)
    looked = F.flatten(F.array(*[_runs("words", *(lambda s: (s[0], 1, s[1]))(_seed(n))) for n in lengths]))
    return (docs.select(F.col(id_column).alias("doc"), F.xxhash64(text).alias("digest"), _words(text).alias("words"))
            .select("doc", "digest", F.coalesce(F.size("words"), F.lit(0)).cast("long").alias("n_words"),
                    F.explode_outer(F.transform(looked, lambda x: x["hash"])).alias("hash"))
            .join(_small(cut_lineage(seeds.distinct().withColumn("seeded", F.lit(True)))), "hash", "left")
            .groupBy("doc", "digest", "n_words").agg(F.count("seeded").alias("seeds")))


def find_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       window: int = WINDOW) -> DataFrame:
    """One row for each document: ``doc``, ``digest`` of the text, ``n_words``, ``spans`` and ``items``.

    Spans are merged runs of words inside benchmark windows, ``begin`` to ``end``
    (exclusive), counted from 0; without any, ``spans`` and ``items`` are null.
    """
    known = cut_lineage(benchmark_windows(benchmark, window=window))
    lengths = sorted(r[0] for r in known.select("length").distinct().collect()) or [window]  # at most ``window`` values
    scanned = cut_lineage(_scan(docs, known, lengths, id_column, text_column))
    near = _small(scanned.where("seeds > 0").select(F.struct("doc", "digest").alias("near_")))
    text = F.col(text_column)
    same = F.col(id_column).eqNullSafe(F.col("near_.doc")) & (F.xxhash64(text) == F.col("near_.digest"))
    runs = F.flatten(F.array(*[_runs("words", n) for n in lengths]))
    hits = (docs.join(near, same).select("near_.doc", "near_.digest", _words(text).alias("words"))
            .select("doc", "digest", "words", F.explode(runs).alias("found"))
            .join(_small(known.select("hash", "run", "items")), F.col("found.hash") == F.col("hash"))
            .where(F.slice("words", F.col("found.at"), F.col("found.length")) == F.col("run"))
            .groupBy("doc", "digest").agg(
                F.array_sort(F.collect_set(F.struct((F.col("found.at") - 1).alias("begin"),
                                                    (F.col("found.at") - 1 + F.col("found.length")).alias("end")))).alias("hits"),
                F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("items")))
    # A span ends where the next hit begins after the furthest end so far.
    merged = F.expr("""
        aggregate(hits, cast(array() as array<struct<begin int, end int>>), (spans, x) ->
            if(size(spans) > 0 and x.begin <= element_at(spans, -1).end,
               concat(slice(spans, 1, size(spans) - 1), array(named_struct(
                   'begin', element_at(spans, -1).begin, 'end', greatest(element_at(spans, -1).end, x.end)))),
               concat(spans, array(named_struct('begin', x.begin, 'end', x.end)))))""")
    hits = hits.select(F.struct("doc", "digest").alias("hit_"), merged.alias("spans"), "items")
    same = F.col("doc").eqNullSafe(F.col("hit_.doc")) & (F.col("digest") == F.col("hit_.digest"))
    return scanned.join(hits, same, "left").select("doc", "digest", "n_words", "spans", "items")


def mark_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                       window: int = WINDOW, percent: int = PERCENT) -> DataFrame:
    """Words, hit words, items and verdict for each document.

    Returns ``doc``, ``digest``, ``n_words``, ``n_hit``, ``items`` and ``contaminated``.
    Null and blank texts have no words. Items without words match nothing, and items
    without an id count as hits but not in ``items``. Rows that repeat both id and
    text give one row.
    """
    n_hit = F.coalesce(F.aggregate("spans", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["begin"]), F.lit(0))
    return (find_contamination(docs, benchmark, id_column, text_column, window)
            .select("doc", "digest", "n_words", n_hit.cast("long").alias("n_hit"),
                    F.coalesce("items", F.array().cast("array<string>")).alias("items"))
            .withColumn("contaminated", (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words"))))


def remove_contamination(docs: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                         spans_only: bool = False, percent: int = PERCENT) -> DataFrame:
    """Drop contaminated documents or, with ``spans_only``, cut the benchmark's words out of every text."""
    text = F.col(text_column)
    if not spans_only:
        marked = mark_contamination(docs, benchmark, id_column, text_column, percent=percent).where("contaminated")
        same = F.col(id_column).eqNullSafe(F.col("f_.doc")) & (F.xxhash64(text) == F.col("f_.digest"))
        return docs.join(marked.select(F.struct("doc", "digest").alias("f_")), same, "left_anti")
    found = find_contamination(docs, benchmark, id_column, text_column).where("spans is not null")
    found = found.select(F.struct("doc", "digest", "spans").alias("f_"))
    same = F.col(id_column).eqNullSafe(F.col("f_.doc")) & (F.xxhash64(text) == F.col("f_.digest"))
    # Each piece is a word with what stands before it; the last one is what follows the last word.
    pieces = F.regexp_extract_all(text, F.lit(f"{_GAP}*{_WORD}+|{_GAP}+$"), F.lit(0))
    left = F.filter(pieces, lambda _, at: ~F.exists("f_.spans", lambda s: (at >= s["begin"]) & (at < s["end"])))
    return docs.join(found, same, "left").select(*[
        F.when(F.col("f_").isNull(), text).otherwise(F.array_join(left, "")).alias(c) if c == text_column else F.col(c)
        for c in docs.columns])


def benchmark_contamination(spark: SparkSession, base: str) -> DataFrame:
    """Benchmark passages in every document: words hit, items found, and whether 5% of the words are hit."""
    marked = mark_contamination(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))
    return marked.select(
        F.col("doc").alias("doc_id"), "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        "contaminated")
