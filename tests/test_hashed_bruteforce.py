"""The hashed recipe recomputed in plain Python: buckets, term counts, IDF and feature vectors."""

import math
import re
from collections import Counter

import pandas as pd
import pytest

from mailscope.operators.vectorize import english_stop_words
from mailscope.plans import corpus

MASK = 0xFFFFFFFF


def murmur3_32(data: bytes, seed: int = 42) -> int:
    """Standard MurmurHash3 x86 32-bit, returned as a signed integer."""
    c1, c2 = 0xCC9E2D51, 0x1B873593
    h = seed & MASK
    n = len(data) // 4
    for i in range(n):
        k = int.from_bytes(data[4 * i:4 * i + 4], "little")
        k = (k * c1) & MASK
        k = ((k << 15) | (k >> 17)) & MASK
        k = (k * c2) & MASK
        h ^= k
        h = ((h << 13) | (h >> 19)) & MASK
        h = (h * 5 + 0xE6546B64) & MASK
    tail = data[4 * n:]
    k = 0
    for i, b in enumerate(tail):
        k |= b << (8 * i)
    if tail:
        k = (k * c1) & MASK
        k = ((k << 15) | (k >> 17)) & MASK
        k = (k * c2) & MASK
        h ^= k
    h ^= len(data)
    h ^= h >> 16
    h = (h * 0x85EBCA6B) & MASK
    h ^= h >> 13
    h = (h * 0xC2B2AE35) & MASK
    h ^= h >> 16
    return h - (1 << 32) if h & 0x80000000 else h


def bucket(token: str) -> int:
    return murmur3_32(token.encode("utf-8")) % 300


_STOPS: set = set()


def stops() -> set:
    if not _STOPS:
        _STOPS.update(w.lower() for w in english_stop_words())
    return _STOPS


def kept(text: str) -> list:
    parts = re.split(r"[ \t\n\x0b\f\r]", text.lower())
    while len(parts) > 1 and parts[-1] == "":
        parts.pop()
    if parts == [""] and text != "":
        parts = []
    return [t for t in parts if t.lower() not in stops()]


def test_known_buckets():
    assert [bucket(t) for t in ["", "bank", "login", "verify"]] == [72, 182, 237, 236]


def test_term_counts_match_python(spark, medium):
    stops()
    subjects = pd.read_parquet(f"{medium}/labelled_mail.parquet")["subject"].fillna("").unique()
    want = set()
    for s in subjects:
        for b, c in Counter(bucket(t) for t in kept(s)).items():
            want.add((s, b, c))
    got = {(r["subject"], r["bucket"], r["count"]) for r in corpus.hashed_term_counts(spark, medium).collect()}
    assert got == want


@pytest.mark.parametrize("folder", ["medium", "odd"])
def test_idf_and_vectors_match_python(spark, request, folder):
    base = request.getfixturevalue(folder)
    lm = pd.read_parquet(f"{base}/labelled_mail.parquet")
    n = len(lm)
    idf = {}
    for field in ("subject", "body"):
        df = Counter()
        for text in lm[field].fillna(""):
            df.update({bucket(t) for t in kept(text)})
        idf[field] = {b: (df[b], math.log((n + 1) / (df[b] + 1))) for b in range(300)}
    got = {(r["field"], r["bucket"]): (r["df"], r["idf"]) for r in corpus.hashed_idf(spark, base).collect()}
    assert len(got) == 600
    for (field, b), (dfc, w) in got.items():
        assert dfc == idf[field][b][0] and abs(w - idf[field][b][1]) < 1e-12

    rows = corpus.hashed_feature_vectors(spark, base).collect()
    structural = {(r["sender"], r["subject"], r["body"]): r for r in
                  corpus.email_structural_features(spark, base).collect()}
    assert len(rows) == n
    for r in rows:
        f = r["features"]
        s = structural[(r["sender"], r["subject"], r["body"])]
        assert f[:5] == [s["sender_digits"], s["subj_len"], s["subj_spec"], s["body_ip"], s["url_count"]]
        for offset, field in ((5, "subject"), (305, "body")):
            counts = Counter(bucket(t) for t in kept(r[field]))
            expect = [counts.get(b, 0) * idf[field][b][1] for b in range(300)]
            assert all(abs(a - e) < 1e-9 for a, e in zip(f[offset:offset + 300], expect))
