"""Counts that describe the form of a text, computed for whole Arrow batches with numpy."""

from __future__ import annotations

import numpy as np

from mailscope.llm.words import SPACES, Chunk, Words, byte_sums, mix, row_hashes, windows

REPEAT_WINDOW = 8

_SYMBOLS = np.isin(np.arange(256), np.frombuffer(b"#*$%&|<>", np.uint8))
_LETTERS = np.arange(256)
_UPPER = (_LETTERS >= 65) & (_LETTERS <= 90)
_DIGITS = (_LETTERS >= 48) & (_LETTERS <= 57)
_MARKS = np.isin(_LETTERS, np.frombuffer(b"!?,.;:", np.uint8))
# The first bytes of characters that are part of a word; the other bytes of a character are 0x80 to 0xBF.
_WORD_CHARS = ~SPACES & ~((_LETTERS >= 128) & (_LETTERS < 192))

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_distinct", "n_lines", "n_upper",
          "n_digits", "n_marks")
RATIOS = ("log_words", "word_length", "symbols", "duplicate_lines", "repeated_words", "distinct_words", "line_length",
          "upper", "digits", "marks")


def _distinct(keys: np.ndarray, texts: np.ndarray, n: int) -> np.ndarray:
    """Number of distinct keys of each text."""
    _, first = np.unique(keys ^ mix(texts.astype(np.uint64) + np.uint64(1)), return_index=True)
    return np.bincount(texts[first], minlength=n)


def counts(chunk: Chunk, found: Words) -> dict[str, np.ndarray]:
    """``COUNTS`` for each text of a chunk.

    ``n_dup_lines`` are lines with a word that equal an earlier line, and
    ``n_repeat_words`` the words inside eight-word windows that occur more than once.
    """
    data, texts, n = chunk.data, chunk.texts, len(chunk.texts) - 1
    n_words = np.diff(found.bounds)
    of_word = np.repeat(np.arange(n), n_words)

    breaks = np.flatnonzero(data == 10)
    begins = np.unique(np.concatenate((texts[:-1][np.diff(texts) > 0], breaks + 1)))
    begins = begins[begins < len(data)]
    of_line = np.searchsorted(texts, begins, "right") - 1
    to = np.append(begins[1:], len(data))
    with_word = np.searchsorted(found.starts, to) > np.searchsorted(found.starts, begins)
    hashes = row_hashes(data, begins)[with_word]
    of_line = of_line[with_word]
    n_lines = np.bincount(of_line, minlength=n)

    keys = windows(found.hashes, REPEAT_WINDOW)
    at = np.arange(len(keys))
    at = at[of_word[at] == of_word[at + REPEAT_WINDOW - 1]] if len(keys) else at
    keys = keys[at] ^ mix(of_word[at].astype(np.uint64) + np.uint64(1))
    _, inverse, times = np.unique(keys, return_inverse=True, return_counts=True)
    again = at[times[inverse] > 1]
    edge = np.bincount(again, minlength=len(of_word) + 1) - np.bincount(again + REPEAT_WINDOW, minlength=len(of_word) + 1)
    inside = np.concatenate(([0], np.cumsum(np.cumsum(edge[:len(of_word)]) > 0)))

    return {
        "n_words": n_words, "word_chars": byte_sums(_WORD_CHARS, data, texts),
        "n_symbols": byte_sums(_SYMBOLS, data, texts), "n_dup_lines": n_lines - _distinct(hashes, of_line, n),
        "n_repeat_words": np.diff(inside[found.bounds]), "n_distinct": _distinct(found.hashes, of_word, n),
        "n_lines": n_lines, "n_upper": byte_sums(_UPPER, data, texts), "n_digits": byte_sums(_DIGITS, data, texts),
        "n_marks": byte_sums(_MARKS, data, texts),
    }


def ratios(c: dict[str, np.ndarray]) -> np.ndarray:
    """``RATIOS`` as a matrix with one row for each text; they don't grow with the text's length but for the first."""
    words, chars, lines = (np.maximum(c[k], 1) for k in ("n_words", "word_chars", "n_lines"))
    return np.column_stack([
        np.log1p(c["n_words"]), chars / words, c["n_symbols"] / chars, c["n_dup_lines"] / lines,
        c["n_repeat_words"] / words, c["n_distinct"] / words, np.log1p(words / lines), c["n_upper"] / chars,
        c["n_digits"] / chars, c["n_marks"] / words]).astype(np.float64)
