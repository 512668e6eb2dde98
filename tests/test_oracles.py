"""Queries compared with reference SQL over the same stored tables."""

import pytest

from mailscope.plans import  corpus, index, topic
from tests.oracle import assert_same

QUARANTINE_COLUMNS = ["partition", "offset", "timestamp", "reason"]


@pytest.mark.parametrize("folder", ["small", "odd"])
def test_quarantine_matches_reference_sql(spark, request, folder):
    base = request.getfixturevalue(folder)
    assert_same(topic.raw_quarantine(spark, base).select(*QUARANTINE_COLUMNS), base, topic.RAW_QUARANTINE_SQL)
