"""Byte-pair ids against the tiktoken library."""

import os
import random

import pytest
import tiktoken
from pyspark.sql import functions as F

from mailscope.llm import byte_pairs


@pytest.fixture(scope="module")
def ranks():
    return byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken"))


def texts():
    made = random.Random(3)
    letters = "".join(made.choice("etaoinshrdlu") for _ in range(2000))
    return ["", None, " ", "!", "!!!!!!?", "it's  we'LL\n\n x\t", "Grüße, 東京タワー 🙂👩‍👩‍👧 ١٢٣", "a" * 3000, letters, "0" * 999 + ".5", "\x00\x01   z",
            "Ā" * 5 + "ÿ", "<|endoftext|>", "word " * 3000, "word " * 3000,
            *["".join(made.choice("ab 'sé\n1.漢") for _ in range(60)) for _ in range(40)]]


def test_ids_equal_the_library_and_decode_to_the_text(spark, ranks):
    rows = [*enumerate(texts()), (None, "no id"), (0, "again")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("ids", F.lit("x"))
    # Small blocks, so that several are made in one task.
    found = byte_pairs.encode_texts(docs.coalesce(2), ranks, block_chars=4000)
    found = found.withColumn("bytes", byte_pairs.decode_ids(F.col("ids"), ranks)).collect()
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    got = sorted(((r["doc_id"], r["ids"], bytes(r["bytes"])) for r in found), key=str)
    assert got == sorted(((i, library.encode_ordinary(t or ""), (t or "").encode()) for i, t in rows), key=str)


def test_empty_table_has_no_ids(spark, ranks):
    assert byte_pairs.encode_texts(spark.createDataFrame([], "doc_id long, text string"), ranks).collect() == []


def test_merges_are_recovered_from_ranks():
    ranks = {piece: i for i, piece in enumerate([b"a", b"b", b"c", b"bc", b"abc", b"zz"])}
    assert byte_pairs.merges_of(ranks) == {(b"b", b"c"): b"bc", (b"a", b"bc"): b"abc", (b"z", b"z"): b"zz"}


def test_pairs_are_cut_out_without_regular_expressions(spark):
    ranks = {bytes([i]): i for i in range(256)} | {b"bc": 256, b"abc": 257}
    ids = byte_pairs.encode_words(F.array(F.lit("abcb"), F.lit("c"), F.lit("xbc")), ranks)
    assert "regexp" not in str(ids)
    assert spark.range(1).select(ids).first()[0] == [[257, 98], [99], [120, 256]]
