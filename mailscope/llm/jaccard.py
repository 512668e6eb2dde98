"""Exact near-duplicate groups: a Jaccard join over sets of word n-grams.

Jaccard distance is a metric, so a set that lies near a pivot cannot be close to
one that lies far from it. That only separates texts that have something in
common: unrelated texts are all at a distance of about 1 from every pivot. The
join therefore runs in two steps.

1. *Families.* The n-gram universe is cut into more hash ranges than two linked
   sets can differ in n-grams. Linked sets then agree exactly in at least one range
   that is not empty, so texts that share no range are never compared. Pairs that share
   one are held against their parity sketches, which rule out most chance agreements
   but never a link. Texts connected by what is left form a family.
2. *Regions.* A family too large for one task is divided by pivots: each text goes
   to its nearest pivot and to every other pivot within the triangle-inequality
   window, so both ends of a link always meet at home. Regions are divided again
   until they fit. A region that pivots cannot thin out is dealt into tiles that
   meet pairwise. Each region is joined exactly with an inverted index.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from mailscope.llm.graph import connected
from mailscope.llm.words import chunks, mix, windows, words
from mailscope.session import cut_lineage, freed_shuffles, job_folder
from mailscope.sources.tables import read_table

# N-grams of all texts of a region that one task joins (8 bytes each).
REGION_SIZE = 4_000_000
# Rows of a table of longs up to which it is broadcast.
BROADCAST_ROWS = 1_000_000
PIVOTS = 8
SPLITS = 4
# Sets with one range in common up to which they are compared. Beyond that, all of them join one family.
PAIRED = 200
# Parts in which range marks are shuffled, one after the other. They are the bulk of what a join writes to disk.
PARTS = 4


def _small(df: DataFrame) -> DataFrame:
    """``df``, marked for broadcasting if its counted rows allow it."""
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def _classes(percent: int) -> np.ndarray:
    """First set size of each size class; linked sets lie in the same class or in neighbours."""
    starts = [1]
    while starts[-1] < 1 << 40:
        starts.append(starts[-1] * 10_000 // percent**2 + 1)
    return np.array(starts)


def _marks(grams: np.ndarray, starts: np.ndarray, percent: int) -> np.ndarray:
    """One hash for each range of a sorted set; linked sets have at least one in common.

    Empty ranges say little and are left out if more ranges hold n-grams than linked sets
    can differ in: one of these then agrees. Sets that are both short of that keep all ranges.
    """
    size, out = len(grams), []
    own = int(np.searchsorted(starts, size, "right")) - 1
    for kind in (own, own + 1)[:1 + (size * 100 // percent >= starts[own + 1])]:
        differ = (100 - percent) * 2 * (int(starts[kind + 1]) - 1) // (100 + percent)
        ranges = (differ + 1) * 6 // 5 + 1
        salt = mix(np.array([kind * 1000], np.uint64))
        marks = mix(np.arange(ranges, dtype=np.uint64) ^ salt)
        part = ((grams >> np.uint64(32)) * np.uint64(ranges)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1])))
        filled = part[first].astype(np.int64)
        marks[filled] += np.add.reduceat(mix(grams ^ salt), first)
        out.append(mix(marks[filled] if len(filled) > differ else marks))
    return np.concatenate(out)


def _sketch(grams: np.ndarray) -> bytes:
    """One bit for each slot of a hash table, set if an odd number of n-grams fall into it. Longer sets have more slots."""
    slots = 1 << max(6, (len(grams) - 1).bit_length())
    return np.packbits(np.bincount((grams & np.uint64(slots - 1)).astype(np.int64), minlength=slots) & 1).tobytes()


def _apart(a: bytes, b: bytes) -> int:
    """A number of n-grams in which two sets differ at least, from their sketches."""
    while len(a) != len(b):
        a, b = sorted((a, b), key=len)
        half = len(b) // 2
        b = (int.from_bytes(b[:half]) ^ int.from_bytes(b[half:])).to_bytes(half)
    return (int.from_bytes(a) ^ int.from_bytes(b)).bit_count()


def _sets(column: pa.Array, n: int) -> Iterator[np.ndarray]:
    """The sorted set of n-gram hashes of each text."""
    for chunk in chunks(column):
        found = words(chunk, fold_case=True)
        for at, to in zip(found.bounds[:-1], found.bounds[1:]):
            hashes = found.hashes[at:to]
            grams = windows(hashes, min(n, max(len(hashes), 1)))
            grams.sort()
            yield grams[np.concatenate(([True], grams[1:] != grams[:-1]))] if len(grams) else grams


def _lists(rows: list[np.ndarray]) -> pa.Array:
    offsets = np.concatenate(([0], np.cumsum([len(x) for x in rows]))).astype(np.int32)
    values = np.concatenate(rows) if rows else np.zeros(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values.view(np.int64)))


def _printer(n: int, percent: int, kind: str) -> Callable:
    starts = _classes(percent)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                sets = list(_sets(batch.column("text"), n))
                digests = np.array([mix(x).sum(dtype=np.uint64) for x in sets], np.uint64).view(np.int64)
                names = [c for c in batch.schema.names if c != "text"]
                columns = [*[batch.column(c) for c in names], pa.array([len(x) for x in sets], pa.int64()), pa.array(digests)]
                if kind == "sets":
                    more = {"sets": _lists(sets)}
                else:
                    # Copies within a batch are marked once.
                    named = np.flatnonzero(batch.column("doc").is_valid().to_numpy(zero_copy_only=False) & np.array([len(x) > 0 for x in sets]))
                    first = set(named[np.unique(digests[named], return_index=True)[1]].tolist())
                    marks = [_marks(x, starts, percent) if i in first else x[:0] for i, x in enumerate(sets)]
                    more = {"sketch": pa.array([_sketch(x) if i in first else None for i, x in enumerate(sets)], pa.binary())}
                    more |= {f"marks_{part}": _lists([x[x % np.uint64(PARTS) == part] for x in marks]) for part in range(PARTS)}
                yield pa.RecordBatch.from_arrays([*columns, *more.values()], [*names, "n_shingles", "digest", *more])

    return run


def _hashed(texts: DataFrame, n: int, percent: int, kind: str) -> DataFrame:
    """Set size and digest of each text, and either its whole n-gram set (``sets``) or its ``prints``: ``sketch`` and ``marks_0``, ``marks_1`` ..."""
    kept = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in texts.schema if f.name != "text")
    more = "sets array<long>" if kind == "sets" else ", ".join(["sketch binary", *[f"marks_{part} array<long>" for part in range(PARTS)]])
    return texts.mapInArrow(_printer(n, percent, kind), f"{kept}, n_shingles long, digest long, {more}")


def _compared(percent: int) -> Callable:
    """Edges that connect all sets with a common range whose sketches leave a link possible.

    Rows come sorted by range. A range gives fewer edges than it has sets: one that is
    already connected to an earlier set is not compared with the rest of that set's group.
    Edges lead to the first set of a group, which many ranges of near copies have in common,
    so that most of their edges are the same.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, groups = None, []
        for batch in batches:
            edges = set()
            for mark, sets, digest, size, sketch in zip(*(column.to_pylist() for column in batch.columns)):
                if mark != last:
                    last, groups = mark, []
                if sets > PAIRED:
                    groups = groups or [[(digest, size, sketch)]]
                    edges.add((digest, groups[0][0][0]))
                    continue
                joined, apart = [], []
                for group in groups:
                    if any(100 * min(size, n) >= percent * max(size, n)
                           and _apart(sketch, known) * (100 + percent) <= (size + n) * (100 - percent) for _, n, known in group):
                        edges.add((digest, group[0][0]))
                        joined += group
                    else:
                        apart.append(group)
                groups = [*apart, [*joined, (digest, size, sketch)]]
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in edges], pa.int64()), "b": pa.array([b for _, b in edges], pa.int64())})

    return run


def _families(prints: DataFrame, percent: int) -> DataFrame:
    """Different sets that may be connected by links: ``digest`` and ``family``. Others are left out."""
    spark = prints.sparkSession
    sketches = prints.where("sketch is not null").groupBy("digest").agg(F.first("n_shingles").alias("size"), F.first("sketch").alias("sketch"))
    folder = job_folder(spark, "near-duplicates")
    with freed_shuffles(spark):
        for part in range(PARTS):
            marked = prints.select("digest", F.explode(f"marks_{part}").alias("mark")).repartition("mark").distinct()
            shared = marked.withColumn("sets", F.count("*").over(Window.partitionBy("mark"))).where("sets > 1")
            (shared.join(sketches, "digest").select("mark", "sets", "digest", "size", "sketch")
             .repartition("mark").sortWithinPartitions("mark", "digest").mapInArrow(_compared(percent), "a long, b long")
             .write.parquet(f"{folder}/{part}"))
    edges = spark.read.schema("a long, b long").parquet(*[f"{folder}/{part}" for part in range(PARTS)])
    # A set keeps one edge. Its other ends, no more than it has ranges, are connected with each other instead: near copies have these in common.
    edges = (edges.groupBy("a").agg(F.collect_set("b").alias("ends"))
             .select(F.explode(F.array_append("ends", F.col("a"))).alias("a"), F.array_min("ends").alias("b")))
    return connected(edges).select(F.col("node").alias("digest"), F.col("root").alias("family"))


def _too_large(members: DataFrame, key: str, limit: int) -> DataFrame:
    return cut_lineage(members.groupBy(key).agg(F.sum("size").alias("total"), F.count("*").alias("rows"))
                       .where((F.col("total") > limit) & (F.col("rows") > 1)))


def _divide(members: DataFrame, percent: int, limit: int) -> DataFrame:
    """Divide regions above ``limit`` n-grams by pivots, and into tiles where pivots don't help."""
    window = 2 * (100 - percent) / 100 + 1e-9
    for level in range(SPLITS):
        large = _too_large(members, "region", limit)
        if large.isEmpty():
            return members
        chance = F.pmod(F.xxhash64("doc", F.lit(level)), F.lit(1 << 30)) / (1 << 30)
        pivots = (members.join(large, "region").where(chance < F.lit(PIVOTS) / F.col("rows"))
                  .groupBy("region").agg(F.collect_list("hashes").alias("pivots")))
        near = F.transform("pivots", lambda p: F.size(F.array_intersect("hashes", p)) / F.size(F.array_union("hashes", p)))
        cut = (members.join(pivots, "region").withColumn("near", near).withColumn("most", F.array_max("near"))
               .select("*", F.posexplode("near").alias("at", "similarity"))
               .where(F.col("similarity") >= F.col("most") - window)
               .withColumn("home", F.col("home") & (F.col("at") + 1 == F.array_position("near", F.col("most"))))
               .withColumn("region", F.concat_ws("/", "region", "at")).select(members.columns))
        members = cut_lineage(members.join(pivots.select("region"), "region", "left_anti").unionByName(cut))
    large = _too_large(members, "region", limit).withColumn("tiles", F.ceil(2 * F.col("total") / limit).cast("int"))
    tiled = (members.join(large, "region").withColumn("tile", F.pmod(F.xxhash64("doc"), "tiles").cast("int"))
             .select("*", F.explode(F.expr("sequence(0, tiles - 1)")).alias("other"))
             .withColumn("region", F.concat_ws("/", "region", F.least("tile", "other"), F.greatest("tile", "other")))
             .withColumn("across", F.col("tile") != F.col("other")).select(members.columns))
    return members.join(large, "region", "left_anti").unionByName(tiled)


def _join_region(percent: int) -> Callable[[pa.Table], pa.Table]:
    """Exact join of one region: the first linked text and the number of linked documents of each text."""

    def run(region: pa.Table) -> pa.Table:
        region = region.combine_chunks()
        _, firsts = np.unique(region["digest"].to_numpy(), return_index=True)
        region = region.take(pa.array(firsts)).sort_by("doc").combine_chunks()
        rows, sizes = region.num_rows, region["size"].to_numpy()
        copies, tile = region["copies"].to_numpy(), region["tile"].to_numpy()
        across = region["across"][0].as_py()
        lists = region["hashes"].combine_chunks()
        owner = np.repeat(np.arange(rows), sizes)
        _, gram = np.unique(lists.flatten().to_numpy(), return_inverse=True)
        by_gram = owner[np.argsort(gram, kind="stable")]
        ends = np.cumsum(np.bincount(gram))
        begins = np.concatenate(([0], ends[:-1]))
        bounds = np.concatenate(([0], np.cumsum(sizes)))
        root, links = np.arange(rows), copies - 1 if not across else np.zeros(rows, np.int64)
        for i in range(rows):
            grams = gram[bounds[i]:bounds[i + 1]]
            common = np.zeros(rows, np.int64)
            for at in range(0, len(grams), 4096):
                some = grams[at:at + 4096]
                length = ends[some] - begins[some]
                index = np.arange(length.sum()) + np.repeat(begins[some] - np.cumsum(length) + length, length)
                common += np.bincount(by_gram[index], minlength=rows)
            linked = 100 * common >= percent * (sizes[i] + sizes - common)
            linked[i] = False
            links[i] += copies[linked & ((tile != tile[i]) | (not across))].sum()
            joined = np.unique(root[np.flatnonzero(linked)])
            if len(joined):
                root[np.isin(root, np.append(joined, root[i]))] = min(joined[0], root[i])
        doc = region["doc"]
        return pa.table({"doc": doc, "root": doc.take(pa.array(root)),
                         "links": pa.array(np.where(region["home"].to_numpy(zero_copy_only=False), links, 0))})

    return run


def near_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", n: int = 3,
                    percent: int = 90, region_size: int = REGION_SIZE) -> DataFrame:
    """Group the texts of ``docs`` whose sets of ``n``-word shingles are alike.

    Words are runs of non-space characters with A-Z lower-cased. Two documents are
    linked when ``100 * intersection >= percent * union`` of their shingle sets. A
    text of fewer than ``n`` words has one shingle, its whole word sequence.

    Returns one row for each row of ``docs``: the id, ``n_shingles``,
    ``component_id`` (the smallest id reachable by links, the own one included) and
    ``n_links`` (documents linked directly, copies included). A null, empty or blank
    text has no shingles and no links. A row without an id has a null component.
    Rows that repeat an id count as one document with all their texts.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
    # Texts are split into words once. Marks are stored in columns, so that each part of the join reads only its own.
    folder, hashed = job_folder(docs.sparkSession, "prints"), _hashed(texts, n, percent, "prints")
    hashed.write.parquet(folder)
    prints = docs.sparkSession.read.schema(hashed.schema).parquet(folder)
    small = prints.select("doc", "n_shingles", "digest")
    families = cut_lineage(_families(prints, percent))

    # One row for each different set that has copies or a family, with its smallest document.
    different = cut_lineage(
        small.where("doc is not null and n_shingles > 0").groupBy("digest")
        .agg(F.min("doc").alias("doc"), F.max("n_shingles").alias("size"), F.count("*").alias("copies"))
        .join(families, "digest", "left").where("copies > 1 or family is not null"))
    wanted = different.where("family is not null").select("doc", "family", F.col("digest").alias("own"), "size", "copies")
    sets = _hashed(texts.join(_small(wanted), "doc"), n, percent, "sets").where("digest = own and size > 0")
    members = sets.select(F.col("family").cast("string").alias("region"), "doc", "digest", "size", "copies", F.col("sets").alias("hashes"),
                          F.lit(True).alias("home"), F.lit(0).alias("tile"), F.lit(False).alias("across"))
    if not _too_large(wanted, "family", region_size).isEmpty():
        members = _divide(cut_lineage(members), percent, region_size)
    joined = cut_lineage(members.groupBy("region").applyInArrow(_join_region(percent),
                                                                f"doc {kind}, root {kind}, links long"))

    # Copies of a set follow the document that stood for it.
    counts = joined.groupBy("doc").agg(F.sum("links").alias("links"))
    chosen = different.join(counts, "doc", "left").select(
        "digest", F.col("doc").alias("chosen"), F.coalesce("links", F.col("copies") - 1).alias("links"))
    copies = small.where("doc is not null").join(chosen, "digest").select("doc", "chosen", "links")
    roots = connected(joined.select(F.col("doc").alias("a"), F.col("root").alias("b"))
                      .union(copies.select("doc", "chosen")))
    linked = copies.groupBy("doc").agg(F.max("links").alias("n_links"))
    return (small.join(roots.withColumnRenamed("node", "doc"), "doc", "left").join(linked, "doc", "left")
            .select(F.col("doc").alias(id_column), "n_shingles", F.coalesce("root", "doc").alias("component_id"),
                    F.coalesce("n_links", F.lit(0)).alias("n_links")))


def near_duplicate_groups(spark: SparkSession, base: str) -> DataFrame:
    """Groups of near-identical documents: three-word shingles, Jaccard similarity of at least 0.9."""
    return near_duplicates(read_table(spark, base, "documents"))
