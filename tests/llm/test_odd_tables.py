"""Every corpus operator and pipeline stage on nulls, repeats, very long texts, clashing columns and empty tables."""

import tempfile

import pytest
from mailscope.llm import (contamination, factorization, jaccard, licenses, lines, mixing, personal_data, quality_rules,
                           token_counts)

LONG = " ".join(f"w{i % 5003}\n" if i % 9 == 0 else f"w{i % 5003}" for i in range(20_000))
ROWS = [(1, "one two three four five six", "en", "a", 27), (1, "one two three four five six", "en", "a", 27), (2, None, None, None, None),
        (None, "no id\nat all\nhere", "en", "a", 18), (3, "", "", "", 0), (4, " \n\t ", "en", "b", 4), (5, LONG, "en", "b", len(LONG)),
        (6, "no id\nat all\nhere", "en", None, 18), (None, None, None, None, None)]
# Names that the operators use for columns of their own.
CLASHES = ["doc", "digest", "hash", "words", "text_", "label", "labelled", "score", "size", "target", "ticket", "copies", "threshold",
           "lines", "component", "items", "item", "spans", "run", "first", "n_words", "kept", "again", "of", "gone", "found"]


@pytest.fixture(scope="module")
def odd_docs(spark):
    docs = spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string, n_chars long")
    return docs.selectExpr("*", *[f"'x' AS {name}" for name in CLASHES]).cache()


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(1, 1), (2, 0), (3, None), (None, 1), (4, 0), (5, 1)], "doc_id long, quality int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "two three four"), (2, None), (None, "w1 w2"), (3, ""), (3, "two three four")], "item_id long, text string")


# Each operator with the number of rows that it gives for ROWS, where that is fixed.
OPERATORS = {
    "contamination": (lambda d, lab, b: contamination.mark_contamination(d, b), 8),
    "contaminated documents": (lambda d, lab, b: contamination.remove_contamination(d, b), None),
    "contaminated spans": (lambda d, lab, b: contamination.remove_contamination(d, b, spans_only=True), 9),
    "quality": (lambda d, lab, b: factorization.score_quality(d, lab), 9),
    "licenses": (lambda d, lab, b: licenses.find_licenses(d), None),
    "tokens": (lambda d, lab, b: token_counts.count_tokens(d, token_counts.Vocabulary({"▁": -1.0, "w": -2.0}, 1, -9.0)), 9),
    "personal data": (lambda d, lab, b: personal_data.find_personal_data(d), 9),
    "near duplicates": (lambda d, lab, b: jaccard.near_duplicates(d), 9),
    "lines": (lambda d, lab, b: lines.remove_repeated_lines(d), 9),
    "mixture": (lambda d, lab, b: mixing.mix_sources(d), None),
    "rules": (lambda d, lab, b: quality_rules.apply_rules(d, lab), 9),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_operator(odd_docs, labels, benchmark, name):
    run, rows = OPERATORS[name]
    found = run(odd_docs, labels, benchmark).collect()
    assert rows is None or len(found) == rows
    assert run(odd_docs.limit(0), labels.limit(0), benchmark.limit(0)).collect() == []
