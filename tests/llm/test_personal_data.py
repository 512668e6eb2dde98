"""Patterns against plain regular expressions, the field against all tag sequences. All personal data is made up."""

import random
import re
from itertools import product

import numpy as np
import pytest

from mailscope.llm import personal_data as P

PLAIN = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
         r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def plain_spans(text):
    checks = [lambda m: True, lambda m: all(int(p) <= 255 for p in m.split(".")),
              lambda m: 16 <= len(re.sub("[ -]", "", m)) <= 19 and P._luhn(re.sub("[ -]", "", m)),
              lambda m: 8 <= len(re.sub("[^0-9]", "", m)) <= 15]
    return [(k, *m.span()) for k, pattern in enumerate(PLAIN) for m in re.finditer(pattern, text) if checks[k](m[0])]


def test_patterns_equal_plain_expressions():
    made = random.Random(7)
    pieces = ["a", "é", "@", ".", "-", " ", "+", "(", ")", "0", "1", "25", "255", "4111 1111 1111 1111", "x.y", "\n", "@b.c", "1.2.3.4"]
    for _ in range(20_000):
        text = "".join(made.choice(pieces) for _ in range(made.randint(0, 14)))
        assert P.pattern_spans(text) == plain_spans(text), text


def test_long_digit_runs_are_read():
    text = "0" * 5000 + ".1.1.1 and " + "9" * 5000 + ".1.1.1"
    assert P.pattern_spans(text) == [(1, 0, 5006)]


@pytest.fixture(scope="module")
def field():
    return P.train_field()


def test_decoding_equals_search_of_all_tag_sequences(field):
    made = random.Random(2)
    known = [f.split(" ", 1)[1] for f in field.features if f.startswith("shape ")]
    runs = [P.Run([made.choice(known) for _ in range(made.randint(1, 5))], made.choice([[], ["left order"], ["left at", "right after"]])) for _ in range(60)]
    for run, tags in zip(runs, P.decode(field, runs)):
        local = [sum(field.emission[field.features[f]] for f in names if f in field.features) for names in P._describe(run)]

        def score(way):
            return sum(row[t] for row, t in zip(local, way)) + sum(field.transition[a, b] for a, b in zip(way, way[1:]))

        assert np.isclose(score(tuple(tags)), max(map(score, product(range(len(P.TAGS)), repeat=len(local)))))


def test_words_beside_a_number_decide(spark):
    docs = spark.createDataFrame([(1, "Call me at 555-0142 please"), (2, "Order 555-0142 was sent"), (3, "w" * 70 + "@intranet"), (4, "12")],
                                 "doc_id long, text string")
    found = {r["doc_id"]: r["spans"] for r in P.find_personal_data(docs).collect()}
    assert found[1] == "phone:11:19" and found[2] == "" and found[3] == "email:0:79" and found[4] == ""
