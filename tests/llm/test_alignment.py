"""Token alignment against a plain walk over bytes."""

import os
from collections import Counter

import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from mailscope.llm import alignment

TEXTS = ["Hello, world! it's <|endoftext|> here", "", None, " ", "  two  spaces\n\n\tand tabs ", "Grüße 東京タワー 🙂 ١٢٣", "hello hello hello",
         "<s> </s> <0x41> <unk> ▁ mark", "\x00 null", "é ﬁ ½  x", "the quick brown fox " * 500, "hello hello hello"]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(f"{folder}/byte_bpe_50k.json", encoding="utf-8") as a, open(f"{folder}/piece_bpe_32k.model", "rb") as b:
        return a.read(), b.read()


def plain(texts, files):
    """Groups and links of each text, found token by token."""
    first = tokenizers.Tokenizer.from_str(files[0])
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_proto=files[1])
    letters, out = alignment.byte_letters(), []
    for text in texts:
        a = first.encode(" " + (text or ""), add_special_tokens=False)
        a = [(i, bytes(letters[c] for c in token)) for i, token in zip(a.ids, a.tokens)]
        b = [(i, bytes([int(p[3:5], 16)]) if second.is_byte(i) else p.replace("▁", " ").encode())
             for i in second.encode(text or "") for p in [second.id_to_piece(i)]]
        if not text or not b" " + text.encode() == b"".join(x for _, x in a) == b"".join(x for _, x in b):
            out.append((0, 0, [], []))
            continue
        ends = [{}, {}]
        for side, tokens in zip(ends, (a, b)):
            at = 0
            for i, piece in tokens:
                at += len(piece)
                side[at] = i
        groups, links, before = [], [], 0
        for end in sorted(ends[0].keys() & ends[1].keys()):
            groups.append("|".join(",".join(str(i) for at, i in side.items() if before < at <= end) for side in ends))
            links.append((ends[0][end], ends[1][end]))
            before = end
        out.append((len(a), len(b), groups, links))
    return out


def test_alignment_equals_plain_walk(spark, files):
    rows = [*enumerate(TEXTS), (None, TEXTS[0]), (0, TEXTS[0])]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumn("links", F.lit("x")).repartition(3)
    expected = plain([t for _, t in rows], files)
    counts = Counter(pair for *_, links in expected for pair in links)
    most = {b: max(n for (_, other), n in counts.items() if other == b) for _, b in counts}
    found = alignment.add_link_counts(alignment.align_tokens(docs, *files)).collect()
    assert sum(n > 0 for n, *_ in expected) >= 9
    assert sorted(map(tuple, found), key=str) == sorted([
        (i, n_a, n_b, len(groups), ";".join(groups), len(links), sum(counts[x] == most[x[1]] for x in links), sum(counts[x] for x in links))
        for (i, _), (n_a, n_b, groups, links) in zip(rows, expected)], key=str)


def test_overlaps_are_all_pairs_that_share_a_byte():
    a = alignment._tokens([[0, 1, 2], [1]], [b"ab", b"c", b"defg"])
    b = alignment._tokens([[0, 1, 1, 2], [0]], [b"a", b"bc", b"de"])
    pairs = alignment.overlaps(a, b)
    rows = [(x.begin, y.begin) for x in a.itertuples(index=False) for y in b.itertuples(index=False)
            if x.doc == y.doc and x.begin < y.end and y.begin < x.end]
    assert sorted(zip(pairs["begin_a"], pairs["begin_b"])) == sorted(rows)


def test_empty_table(spark, files):
    none = spark.createDataFrame([], "doc_id long, text string")
    assert alignment.add_link_counts(alignment.align_tokens(none, *files)).collect() == []
