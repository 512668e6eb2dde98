"""Align the tokens of two tokenizers on the same texts, and count which tokens go together.

Both tokenizers cut the same bytes. For each batch of texts, two as-of merges keyed by
document find the token of the other side that covers each token's start; together they
give all overlaps. Tokens that end at the same byte are linked and close a group.
"""

from __future__ import annotations

import json
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain, pairwise
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.byte_pairs import SPLIT_PATTERN
from mailscope.session import job_folder
from mailscope.sources.tables import read_table

# Characters of text that are aligned together; a longer text is aligned alone.
BATCH_CHARS = 1 << 20
# Distinct pairs of tokens up to which their counts are broadcast.
BROADCAST_ROWS = 1_000_000


def byte_letters() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level vocabulary, and the byte."""
    printable = [*range(ord("!"), ord("~") + 1), *range(ord("¡"), ord("¬") + 1), *range(ord("®"), ord("ÿ") + 1)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class _Encoder(NamedTuple):
    """``encode`` gives the ids of a text after a space; ``table`` has the bytes of each id."""

    encode: Callable[[list[str]], list[list[int]]]
    table: list[bytes]


@lru_cache(maxsize=2)
def _byte_level(definition: str) -> _Encoder:
    """Encoder of a byte-level tokenizer whose ids follow the order of its merges."""
    model = json.loads(definition)["model"]
    merged = [model["vocab"]["".join(pair.split(" ") if isinstance(pair, str) else pair)] for pair in model["merges"]]
    if merged != sorted(merged):
        raise ValueError("the ids of the tokenizer do not follow the order of its merges")
    letters = byte_letters()
    ranks = {bytes(letters[c] for c in token): i for token, i in model["vocab"].items() if all(c in letters for c in token)}
    tokenizer = tiktoken.Encoding("byte level", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    table = [b""] * (max(ranks.values()) + 1)
    for piece, i in ranks.items():
        table[i] = piece
    return _Encoder(lambda texts: [tokenizer.encode_ordinary(" " + text) for text in texts], table)


@lru_cache(maxsize=2)
def _pieces(definition: bytes) -> _Encoder:
    """Encoder of a SentencePiece model, which puts a space before each text."""
    model = sentencepiece.SentencePieceProcessor(model_proto=definition)
    table = [bytes([int(piece[3:-1], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
             for i, piece in enumerate(map(model.id_to_piece, range(model.get_piece_size())))]
    return _Encoder(lambda texts: model.encode(texts, num_threads=1), table)


def _tokens(ids: list[list[int]], table: list[bytes]) -> pd.DataFrame:
    """One row for each token: the text's place, the token's id, and where it begins and ends in the joined bytes of all texts."""
    flat = np.fromiter(chain.from_iterable(ids), np.int64)
    ends = np.cumsum(np.array([len(piece) for piece in table])[flat])
    return pd.DataFrame({"doc": np.repeat(np.arange(len(ids)), [len(x) for x in ids]), "id": flat,
                         "begin": np.concatenate(([0], ends[:-1]))[:len(flat)], "end": ends})


def overlaps(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
    """All pairs of tokens that share a byte: columns of both sides with the suffixes ``_a`` and ``_b``.

    Of two such tokens, one begins inside the other, so the token that covers each
    begin is looked up in both directions.
    """
    a, b = a.add_suffix("_a"), b.add_suffix("_b")
    begins_in_b = pd.merge_asof(a, b, left_on="begin_a", right_on="begin_b", left_by="doc_a", right_by="doc_b")
    begins_in_a = pd.merge_asof(b, a, left_on="begin_b", right_on="begin_a", left_by="doc_b", right_by="doc_a")
    return pd.concat([begins_in_b, begins_in_a[begins_in_a["begin_a"] < begins_in_a["begin_b"]]], ignore_index=True)


@lru_cache(maxsize=2)
def _written(ids: int) -> list[str]:
    """Each id followed by a comma, a bar and a semicolon."""
    return [f"{i}{sign}" for i in range(ids) for sign in ",|;"]


def _group_texts(a: pd.DataFrame, b: pd.DataFrame, links: pd.DataFrame, texts: int, written: list[str]) -> list[str]:
    """Each text's groups: ids of one side joined by commas, ``|``, those of the other side; groups are joined by ``;``."""
    cuts = np.sort(links["end_a"].to_numpy())
    rows = np.concatenate([2 * np.searchsorted(cuts, a["end"]), 2 * np.searchsorted(cuts, b["end"]) + 1])
    order = np.argsort(rows, kind="stable")
    side = rows[order]
    docs, names = np.concatenate([a["doc"], b["doc"]])[order], np.concatenate([a["id"], b["id"]])[order]
    last = np.append(side[1:] != side[:-1], True)[:len(side)]
    # What follows an id: a comma inside a side, else a bar or a semicolon.
    joined = [written[i] for i in (3 * names + np.where(last, 1 + side % 2, 0)).tolist()]
    bounds = np.searchsorted(docs, np.arange(texts + 1)).tolist()
    return ["".join(joined[at:to])[:-1] for at, to in pairwise(bounds)]


def _aligned(texts: list[str | None], sides: list[_Encoder]) -> dict[str, pa.Array]:
    given = [text or "" for text in texts]
    ids = [side.encode(given) for side in sides]
    joined = [[b"".join(map(side.table.__getitem__, x)) for x in found] for side, found in zip(sides, ids)]
    same = [text != "" and x == y == b" " + text.encode() for text, x, y in zip(given, *joined)]
    a, b = (_tokens([x if ok else [] for x, ok in zip(found, same)], side.table) for side, found in zip(sides, ids))
    links = overlaps(a, b)
    links = links[links["end_a"] == links["end_b"]]
    places = np.arange(len(texts) + 1)
    counted = links.groupby(["doc_a", "id_a", "id_b"]).size()
    doc, id_a, id_b = (counted.index.get_level_values(i).to_numpy() for i in range(3))
    pairs = pa.StructArray.from_arrays([pa.array(id_a, pa.int32()), pa.array(id_b, pa.int32()), pa.array(counted.to_numpy(), pa.int64())],
                                       ["a", "b", "n"])
    return {**{name: pa.array(np.bincount(side["doc"], minlength=len(texts)), pa.int64()) for name, side in (("n_a", a), ("n_b", b))},
            # Tokens hold at least one byte, so each common end is the end of one group.
            "n_groups": pa.array(np.bincount(links.drop_duplicates("end_a")["doc_a"].astype(int), minlength=len(texts)), pa.int64()),
            "groups": pa.array(_group_texts(a, b, links, len(texts), _written(max(len(side.table) for side in sides))), pa.string()),
            "links": pa.ListArray.from_arrays(pa.array(np.searchsorted(doc, places), pa.int32()), pairs)}


def _aligner(byte_level: str, pieces: bytes) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sides = [_byte_level(byte_level), _pieces(pieces)]
        for batch in batches:
            sizes = np.cumsum(batch.column("text").fill_null("").to_pandas().str.len().to_numpy(int))
            at = 0
            while at < batch.num_rows:
                before = sizes[at - 1] if at else 0
                to = max(at + 1, int(np.searchsorted(sizes, before + BATCH_CHARS, "right")))
                some = batch.slice(at, to - at)
                found = _aligned(some.column("text").to_pylist(), sides)
                yield pa.RecordBatch.from_pydict({"doc": some.column("doc"), **found})
                at = to

    return run


def align_tokens(docs: DataFrame, byte_level: str, pieces: bytes, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Tokens of each text under a byte-level tokenizer and a SentencePiece model, and how they go together.

    ``byte_level`` and ``pieces`` are the contents of the tokenizers' files. The first
    tokenizer reads the text after a space, which the second one adds by itself. Returns one
    row for each row of ``docs``: ``n_a`` and ``n_b`` tokens, ``n_groups`` and ``groups``
    (``a1,a2|b1;a3|b2,b3``), cut where both sides have a token end, and ``links``, the pairs
    of ids that end together and how often. Texts that are null or empty, and those that a
    tokenizer does not keep byte by byte, have no tokens.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
            .mapInArrow(_aligner(byte_level, pieces), f"doc {kind}, n_a long, n_b long, n_groups long, groups string, "
                                                      "links array<struct<a: int, b: int, n: long>>")
            .withColumnRenamed("doc", id_column))


def add_link_counts(aligned: DataFrame) -> DataFrame:
    """Replace ``links`` by numbers that compare each link with all texts.

    The count of a pair of ids is how often it is linked anywhere. ``n_links`` are the
    text's links, ``n_best`` those whose count is the highest that their second id has,
    ties included, and ``count_sum`` adds up the counts. ``aligned`` is stored first, so
    that texts are aligned once.
    """
    spark, folder = aligned.sparkSession, job_folder(aligned.sparkSession, "alignment")
    aligned.withColumn("row_", F.monotonically_increasing_id()).write.parquet(folder)
    stored = spark.read.parquet(folder)
    linked = stored.select("row_", F.explode("links").alias("link")).select("row_", "link.*")
    pairs = linked.groupBy("a", "b").agg(F.sum("n").alias("count"))
    best = pairs.groupBy("b").agg(F.max("count").alias("most"))
    known = pairs.join(best, "b").select("a", "b", "count", (F.col("count") == F.col("most")).alias("best"))
    known = F.broadcast(known) if pairs.count() <= BROADCAST_ROWS else known
    totals = linked.join(known, ["a", "b"]).groupBy("row_").agg(
        F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"),
        F.sum(F.col("n") * F.col("count")).alias("count_sum"))
    return stored.drop("links").join(totals, "row_", "left").drop("row_").fillna(0, ["n_links", "n_best", "count_sum"])


def document_alignments(spark: SparkSession, base: str, folder: str | None = None) -> DataFrame:
    """Token alignment of every document. The tokenizers' files are in TOKENIZER_DIR unless ``folder`` is given."""
    folder = folder or os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a, open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
        aligned = align_tokens(read_table(spark, base, "documents"), a.read(), b.read())
    digest = F.when(F.col("n_a") > 0, F.sha2("groups", 256)).otherwise("")
    return add_link_counts(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
