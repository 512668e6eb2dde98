"""Count the tokens of texts under a unigram vocabulary.

A word is cut into the vocabulary's pieces with the highest total score. The best score
of a prefix does not depend on what follows, so the distinct words of a batch go into a
trie and each prefix is scored once, however many words share it. Words are visited in
sorted order, which is the order of a walk through the trie: only the scores along the
current path are held.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.sources.tables import read_table

# Word counts that a task remembers between batches; beyond that it starts afresh.
REMEMBERED = 300_000
WORD_START = "▁"


class Vocabulary(NamedTuple):
    """Scores of pieces, the longest piece, and the score of one byte of an unknown character."""

    scores: dict[str, float]
    longest: int
    byte: float


def load_vocabulary(path: str) -> Vocabulary:
    """Pieces of a SentencePiece model as a unigram vocabulary.

    Models made by merging rank their pieces instead of giving probabilities. A piece's
    score is then the logarithm of its share if frequencies fall with the rank.
    """
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    normal = [i for i in range(model.get_piece_size())
              if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i) or model.is_unused(i))]
    scores = np.array([model.get_score(i) for i in normal])
    if (np.diff(scores) == -1).mean() > 0.9:
        scores = -np.log(np.arange(len(normal)) + 2.7) - np.log(np.log(len(normal)))
    table = {model.id_to_piece(i): float(s) for i, s in zip(normal, scores)}
    return Vocabulary(table, max(map(len, table)), float(scores.min()) - 10)


def count_pieces(words: Iterable[str], vocabulary: Vocabulary) -> dict[str, int]:
    """Tokens of each distinct word. Among cuts with equal scores the one with the longest last piece counts.

    A character outside the vocabulary costs one token for each of its UTF-8 bytes.
    """
    table, longest, byte = vocabulary
    out, before = {}, ""
    best, tokens = [0.0], [0]  # for each prefix on the path through the trie
    for word in sorted(set(words)):
        shared = len(os.path.commonprefix((before, word)))
        del best[shared + 1:], tokens[shared + 1:]
        for end in range(shared + 1, len(word) + 1):
            size = len(word[end - 1].encode("utf-8", "surrogatepass"))
            top, count = best[end - 1] + byte * size, tokens[end - 1] + size
            for begin in range(max(0, end - longest), end):
                score = table.get(word[begin:end])
                if score is not None and best[begin] + score > top:
                    top, count = best[begin] + score, tokens[begin] + 1
            best.append(top)
            tokens.append(count)
        out[word], before = tokens[-1], word
    return out


def _counter(vocabulary: Vocabulary) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known: dict[str, int] = {}
        for whole in batches:
            for at in range(0, whole.num_rows, 500):
                batch = whole.slice(at, 500)
                bags = [Counter((text or "").split()) for text in batch.column("text").to_pylist()]
                if len(known) > REMEMBERED:
                    known = {}
                new = {word for bag in bags for word in bag if word not in known}
                known |= {word[1:]: n for word, n in count_pieces((WORD_START + w for w in new), vocabulary).items()}
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc"), pa.array([bag.total() for bag in bags], pa.int64()),
                     pa.array([sum(n * known[word] for word, n in bag.items()) for bag in bags], pa.int64())],
                    ["doc", "n_words", "n_tokens"])

    return run


def count_tokens(docs: DataFrame, vocabulary: Vocabulary, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """``n_words`` and ``n_tokens`` of each row; null, empty and blank texts have none.

    Words are separated by white space. The vocabulary has a fixed size and is sent to
    every task; texts stay in their partition.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
            .mapInArrow(_counter(vocabulary), f"doc {kind}, n_words long, n_tokens long")
            .withColumnRenamed("doc", id_column))


def document_tokens(spark: SparkSession, base: str, model: str | None = None) -> DataFrame:
    """Tokens of every document. The model is a file of the folder in TOKENIZER_DIR unless its path is given."""
    path = model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return count_tokens(read_table(spark, base, "documents"), load_vocabulary(path))
