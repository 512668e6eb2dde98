"""The CSV corpus reader keeps texts as they are."""

import tempfile

from mailscope.sources.corpus import read_corpus

TEXTS = [" padded\t", 'say "hi", ok', "line\nbreak\n", "dos\r\nbreak\r\n", "back\\slash\\", '"', "é😀", "007", "\\\"", ",", None, ""]


def test_csv_fields_survive(spark):
    path = tempfile.mkdtemp(prefix="corpus-") + "/corpus.csv"

    def field(text):
        return "" if text is None else '"' + text.replace('"', '""') + '"'

    with open(path, "w", encoding="utf-8", newline="") as f:
        f.write('"label","body","sender"\n')
        for i, text in enumerate(TEXTS):
            f.write(f'"{i}",{field(text)},{field(text)}\n')
    rows = {int(r["label"]): r for r in read_corpus(spark, path).collect()}
    assert len(rows) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        assert (rows[i]["body"], rows[i]["sender"], rows[i]["subject"]) == (text or None, text or None, None)
