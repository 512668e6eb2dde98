"""Every licence rule in plain text and in source comments, wrapped and unwrapped."""

import textwrap

import pytest

from mailscope.llm.licenses import RULES, SENTENCES, find_licenses

WORDING = dict(SENTENCES)


@pytest.mark.parametrize("between", ["\n", "\n\n"])
def test_rules_are_found_in_comments(spark, between):
    rows = []
    for name, ids in RULES:
        for width in (60, 10_000):
            for marks in ("", "# ", " * ", "// "):
                text = between.join(textwrap.fill(WORDING[i], width) for i in ids)
                rows.append((f"{len(rows)} {name} {width} {marks!r}", name, "\n".join((marks + line).rstrip() for line in ["", *text.split("\n"), ""])))
    docs = spark.createDataFrame(rows, "doc_id string, name string, text string")
    found = {r["doc_id"]: r["licenses"] for r in find_licenses(docs).collect()}
    assert [i for i, name, _ in rows if found.get(i) != [name]] == []
