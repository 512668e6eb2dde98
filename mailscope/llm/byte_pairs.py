"""Byte-pair encoding of texts with Spark's higher-order functions.

A text is cut into words by the tokenizer's split pattern. Each block of documents keeps
every distinct word once, and its documents hold only the places of their words. The
distinct words are encoded inside Spark: a fold over the bytes of a word merges, step by
step, the neighbouring pieces of the lowest rank, which a literal map gives.

While a word is encoded, each piece is one character, ``_FIRST`` plus the piece's id. A
merge is then a replacement of two characters by one, and the order of characters is the
order of ranks.
"""

from __future__ import annotations

import base64
import json
import os
from collections import defaultdict
from collections.abc import Callable, Iterator
from itertools import accumulate, count
from zlib import crc32

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.sources.tables import read_table

# How the rank files expect a text to be cut into words.
SPLIT_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
# Characters of text whose distinct words are encoded together. A longer text is a block of its own.
BLOCK_CHARS = 1 << 25

_FIRST = 0x10000
# Stands before a word that is fully merged.
_DONE = "!"
# A map column is searched from its start, so its entries are dealt to many small maps. Most
# pairs are in none; with several times more places than entries, few of them meet a map at all.
_MAPS = 1 << 18
_BYTES = "ISO-8859-1"


def read_ranks(path: str) -> dict[bytes, int]:
    """Byte pieces and their ranks, from lines of a base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(piece): int(rank) for piece, rank in map(bytes.split, filter(bytes.strip, lines))}


def merges_of(ranks: dict[bytes, int]) -> dict[tuple[bytes, bytes], bytes]:
    """The two pieces from which each longer piece is merged. A piece that no merge gives is left out."""
    out = {}
    for whole, limit in ranks.items():
        parts = [whole[i:i + 1] for i in range(len(whole))]
        while len(parts) > 2:
            rank, at = min((ranks.get(a + b, limit), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
            if rank >= limit:
                break
            parts[at:at + 2] = [parts[at] + parts[at + 1]]
        if len(parts) == 2:
            out[tuple(parts)] = whole
    return out


def _literal_maps(entries: dict[str, str]) -> Column:
    maps: list[dict[str, str] | None] = [None] * _MAPS
    for key, value in entries.items():
        at = crc32(key.encode()) % _MAPS
        maps[at] = {**(maps[at] or {}), key: value}
    return F.from_json(F.lit(json.dumps(maps)), "array<map<string,string>>")


def _find(key: Column, maps: Column) -> Column:
    return F.try_element_at(F.get(maps, F.crc32(key).bitwiseAND(_MAPS - 1).cast("int")), key)


def _with(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with the value computed once however often it is used."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def encode_words(words: Column, ranks: dict[bytes, int]) -> Column:
    """Ids of each word of an array. ``ranks`` hold every single byte, as those of byte-level tokenizers do."""
    char = {piece: chr(_FIRST + rank) for piece, rank in ranks.items()}
    # Each mergeable pair leads to the merged piece, followed by the pair.
    known = {char[a] + char[b]: char[whole] + char[a] + char[b] for (a, b), whole in merges_of(ranks).items()}
    # Words that are pieces themselves need no merging.
    known |= {piece.decode(_BYTES): c for piece, c in char.items()}
    octets = [bytes([i]) for i in range(256) if bytes([i]) in ranks]

    def merge(maps: Column) -> Callable[[Column, Column], Column]:
        def lowest(joined: Column) -> Column:
            # A piece takes four bytes in UTF-8, so pairs are cut out by their places.
            pairs = _with(joined.cast("binary"), lambda data: F.transform(
                F.sequence(F.lit(1), F.octet_length(data) - 7, F.lit(4)), lambda at: F.substr(data, at, F.lit(8)).cast("string")))
            return F.array_min(F.transform(pairs, lambda pair: _find(pair, maps)))

        return lambda joined, _: F.when(joined.startswith(_DONE) | (F.octet_length(joined) < 8), joined).otherwise(_with(
            lowest(joined), lambda low: F.when(low.isNull(), F.concat(F.lit(_DONE), joined)).otherwise(
                F.replace(joined, F.substring(low, 2, 2), F.substring(low, 1, 1)))))

    def encode(name: Column, maps: Column) -> Column:
        single = F.translate(name, b"".join(octets).decode(_BYTES), "".join(char[o] for o in octets))
        fold = F.aggregate(F.sequence(F.lit(1), F.length(name)), single, merge(maps))
        pieces = F.split(F.replace(F.coalesce(_find(name, maps), fold), F.lit(_DONE)), "")
        return F.transform(pieces, lambda piece: F.ascii(piece) - _FIRST)

    return _with(_literal_maps(known), lambda maps: F.transform(
        words, lambda word: _with(F.decode(F.encode(word, "UTF-8"), _BYTES), lambda name: encode(name, maps))))


def _block(docs: list, places: list, words: dict[str, int], kind: pa.DataType) -> pa.RecordBatch:
    ends = pa.array([0, *accumulate(map(len, places))], pa.int32())
    flat = pa.array(np.concatenate([np.zeros(0, np.int32), *places]))
    columns = {"docs": pa.array(docs, kind), "places": pa.ListArray.from_arrays(ends, flat), "words": pa.array(list(words), pa.string())}
    return pa.RecordBatch.from_pydict({name: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
                                       for name, x in columns.items()})


def _numbered() -> dict[str, int]:
    """A dictionary that gives each new key the next number."""
    return defaultdict(count().__next__)


def _splitter(pattern: str, block_chars: int) -> Callable:
    """Blocks of documents: their ids, their distinct words, and the places of each document's words among these."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        find = regex.compile(pattern).findall
        docs, places, words, size, kind = [], [], _numbered(), 0, None
        for batch in batches:
            kind = batch.schema.field("doc").type
            for doc, text in zip(batch.column("doc").to_pylist(), batch.column("text")):
                text = text.as_py() or ""
                if docs and size + len(text) > block_chars:
                    yield _block(docs, places, words, kind)
                    docs, places, words, size = [], [], _numbered(), 0
                docs.append(doc)
                places.append(np.fromiter(map(words.__getitem__, find(text)), np.int32))
                size += len(text)
        if docs:
            yield _block(docs, places, words, kind)

    return run


def encode_texts(docs: DataFrame, ranks: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text",
                 pattern: str = SPLIT_PATTERN, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """``ids``, the token ids of each text, one row for each row of ``docs``.

    Null and empty texts have no ids. Texts stay in their partition; only a block's
    distinct words are encoded, so a word that is everywhere costs little.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    blocks = (docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
              .mapInArrow(_splitter(pattern, block_chars),
                          f"docs array<{kind}>, places array<array<int>>, words array<string>"))
    texts = _with(encode_words(F.col("words"), ranks), lambda codes: F.transform("places", lambda places, i: F.struct(
        F.get("docs", i).alias("doc"), F.flatten(F.transform(places, lambda at: F.get(codes, at))).alias("ids"))))
    return blocks.select(F.explode(texts).alias("text")).select(F.col("text.doc").alias(id_column), "text.ids")


def decode_ids(ids: Column, ranks: dict[bytes, int]) -> Column:
    """The bytes that token ids stand for. Unknown ids stand for none."""
    names = [""] * (max(ranks.values(), default=-1) + 1)
    for piece, rank in ranks.items():
        names[rank] = piece.decode(_BYTES)
    pieces = F.from_json(F.lit(json.dumps(names)), "array<string>")
    return F.encode(F.array_join(F.transform(ids, lambda i: F.get(pieces, i)), ""), _BYTES)


def document_encodings(spark: SparkSession, base: str, ranks_file: str | None = None) -> DataFrame:
    """Token count of every document, with digests of its ids and of the bytes that these decode to.

    The rank file is one of the folder in TOKENIZER_DIR unless its path is given.
    """
    ranks = read_ranks(ranks_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))
    encoded = encode_texts(read_table(spark, base, "documents"), ranks)
    return encoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.btrim(F.to_json("ids"), F.lit("[]")), 256).alias("ids_sha256"),
        F.sha2(decode_ids(F.col("ids"), ranks), 256).alias("decoded_sha256"))
