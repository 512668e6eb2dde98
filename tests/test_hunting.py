"""Searches through the index of character sequences equal full scans and skip files."""

import pytest

from mailscope.operators import text_search as S
from mailscope.plans import hunting, index
from tests.oracle import assert_same

MARCH = (None, "2024-01-01T00:00:00Z", "2025-01-01T00:00:00Z", 1000)


def documents(spark, rows):
    """Index documents, invented for the test, from (id, day of January, subject, body)."""
    made = [(i, f"m{i}", subject, body, f"2024-01-{day:02d} 12:00:00") for i, day, subject, body in rows]
    return spark.createDataFrame(made, "doc_id string, message_id string, subject string, body string, at string").selectExpr(
        "doc_id", "message_id", "'a@one.example' AS sender", "'b@two.example' AS receiver", "timestamp(at) AS date", "subject", "body",
        "'0' AS urls", "double(0) AS label", "array(0.5d, 0.5d) AS probability", "double(1) AS prediction", "'v1' AS model_version",
        "timestamp(at) AS indexed_at")


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_hunt_equals_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(hunting.known_host_hunt(spark, base), base, hunting.KNOWN_HOST_HUNT_SQL)


def test_a_host_is_not_found_inside_a_longer_one(spark):
    texts = ["bad.example", "(bad.example).", "bad.example..", "bad.example:80", "a.bad.example", "bad.example.org", "bad.example-x",
             "xbad.example", "bad.examples", "badxexample", "a-bad.example bad.example,"]
    rows = spark.createDataFrame([(t, "bad.example") for t in texts], "text string, host string")
    found = [r[0] for r in rows.select(S.mentions(rows.text, rows.host)).collect()]
    assert found == [True, True, True, True, False, False, False, False, False, False, True]
