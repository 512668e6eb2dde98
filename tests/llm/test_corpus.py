"""Corpus operators against plain Python on small rows that include odd ones."""

import gzip
import re
import textwrap

import numpy as np
from mailscope.llm import archives, boosting, personal_data
from mailscope.llm.contamination import mark_contamination, remove_contamination
from mailscope.llm.factorization import document_quality
from mailscope.llm.licenses import RULES, find_licenses
from mailscope.llm.lines import remove_repeated_lines
from mailscope.llm.mixing import mix_sources, plan_mixture
from mailscope.llm.quality_rules import text_statistics
from mailscope.llm.token_counts import Vocabulary, count_pieces

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def test_contamination_equals_scan_of_all_windows(spark):
    items = [("a", " ".join(f"k{i}" for i in range(20))), ("b", "Short É item"), ("c", None), (None, "lone"), ("d", "!?")]
    texts = ["x " * 30 + items[0][1][4:70] + " y", "K0, k1 k2", "a short É ITEM; short é item", "", None, "lone lone", items[0][1]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r["doc"]: r for r in mark_contamination(docs, spark.createDataFrame(items, "item_id string, text string")).collect()}

    def split(text):
        return WORD.findall("".join(c.lower() if "A" <= c <= "Z" else c for c in text or ""))

    for i, text in enumerate(texts):
        words, hit, names = split(text), set(), set()
        for name, item in items:
            known = split(item)
            n = min(13, len(known))
            for run in ([known[k:k + n] for k in range(len(known) - n + 1)] if n else []):
                for at in range(len(words) - n + 1):
                    if words[at:at + n] == run:
                        hit |= set(range(at, at + n))
                        names |= {name} - {None}
        assert (found[i]["n_words"], found[i]["n_hit"], set(found[i]["items"])) == (len(words), len(hit), names)
    bench = spark.createDataFrame(items, "item_id string, text string")
    assert {r[0] for r in remove_contamination(docs, bench).select("doc_id").collect()} == {1, 3, 4}
    cut = dict(remove_contamination(docs, bench, spans_only=True).collect())
    assert cut[2] == "a; short é item" and cut[1] == "K0, k1 k2" and cut[4] is None


def test_repeated_passages_stay_where_they_came_first(spark):
    rows = [(1, "a\nb\nc\nd"), (2, "x\nb\n\n c \nd\ny"), (3, "r\nr\nr\nr\nr"), (4, "b\nc"), (5, None), (6, ""), (1, "a\nb\nc\nd")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        (1, "a\nb\nc\nd", 0), (1, "a\nb\nc\nd", 0), (2, "x\n\ny", 3), (3, "r\nr\nr", 2), (4, "b\nc", 0), (5, None, 0), (6, "", 0)], key=str)


def test_long_passages_of_few_lines_are_removed(spark):
    long, half, rest = (" ".join(f"{name}{i}" for i in range(n)) for name, n in (("a", 51), ("b", 30), ("c", 21)))
    fifty = long.rsplit(" ", 1)[0]
    rows = [(1, f"{long}\nx"), (2, f"y\n {long}"), (3, f"{half}\n{rest}"), (4, f"{half}\n\n{rest}\nz"), (5, half), (6, fifty), (7, fifty),
            (8, long), (9, f"{long} d\n{long} d")]
    found = remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[1:] for r in found] == [
        (rows[0][1], 0), ("y", 1), (rows[2][1], 0), ("\nz", 2), (half, 0), (fifty, 0), (fifty, 0), ("", 1), (f"{long} d", 1)]


def test_mixture_meets_targets(spark):
    rows = [(i, "w " * (i % 7 + 1), "abc"[i % 3] if i % 10 else None) for i in range(3000)] + [(9999, None, "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    plan = {r["source"]: r for r in plan_mixture(docs).plan.collect()}
    assert abs(sum(r["target"] for r in plan.values()) - sum(r["source_size"] for r in plan.values())) < 1e-6
    taken = dict.fromkeys(plan, 0)
    for r in mix_sources(docs).collect():
        taken[r["source"]] += len(r["text"].split()) * r["mix_copies"] if r["text"] else 0
        assert r["mix_copies"] <= 3
    assert all(abs(taken[s] - r["target"]) <= 7 for s, r in plan.items())
    assert mix_sources(docs.limit(0)).count() == 0


def test_statistics_equal_plain_counts(spark):
    texts = ["a b\na b\n\nc #$", " ".join("abcdefgh") + " x " + " ".join("abcdefgh"), None, "", "é" * 5, "a\n \na\na"]
    found = text_statistics(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).orderBy("doc").collect()
    assert [tuple(r)[1:6] for r in found] == [
        (6, 7, 2, 1, 0), (17, 17, 0, 0, 16), (0, 0, 0, 0, 0), (0, 0, 0, 0, 0), (1, 5, 0, 0, 0), (3, 3, 0, 2, 0)]


def test_trees_keep_their_directions():
    draw = np.random.default_rng(0)
    rows = draw.random((2000, 2))
    trees = boosting.train(rows, (rows[:, 0] + np.sin(9 * rows[:, 1]) / 2 > 0.6).astype(float), np.array([1, 0]))
    grid = np.column_stack([np.repeat(np.linspace(0, 1, 50)[None], 20, 0).ravel(), np.repeat(np.linspace(0, 1, 20), 50)])
    assert (np.diff(boosting.score(trees, grid).reshape(20, 50), axis=1) >= -1e-12).all()


def test_quality_on_held_out_labels(spark, medium):
    labels = spark.read.parquet(f"{medium}/labels.parquet")
    found = document_quality(spark, medium).where("held_out").join(labels, "doc_id").toPandas()
    good, bad = (found.score[found.quality == q].to_numpy() for q in (1, 0))
    assert (good[:, None] > bad).mean() > 0.95


def test_personal_data_patterns():
    # Invented data in reserved ranges; the card number is a public test number.
    text = "é x.@a@b.example 1.2.3.4.5 300.1.1.1, 4111 1111 1111 1111 +1 (212) 555-0142, +12"
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.pattern_spans(text)]
    assert found == [("email", "a@b.example"), ("ip", "1.2.3.4"), ("card", "4111 1111 1111 1111"), ("phone", "+1 (212) 555-0142")]


def test_token_counts_equal_all_cuts():
    table = Vocabulary({"a": -2.0, "b": -2.5, "ab": -3.0, "abc": -9.0, "ca": -4.0}, 3, -20.0)

    def best(word):
        if not word:
            return 0.0, 0
        ways = [(s + best(word[:-len(p)])[0], 1 + best(word[:-len(p)])[1]) for p, s in table.scores.items() if word.endswith(p)]
        size = len(word[-1].encode())
        return max([*ways, (table.byte * size + best(word[:-1])[0], size + best(word[:-1])[1])])

    words = ["ab", "abc", "abca", "abé", "b", "cab", "", "abcab"]
    assert count_pieces(words, table) == {w: best(w)[1] for w in words}


def test_licenses(spark):
    mit = "Permission is hereby granted, free of charge, to any person"
    rows = [(1, "Text\nReleased under the MIT License.\nMore"), (2, mit), (3, None), (4, "| a\nLicensed under CC BY-NC 4.0.")]
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [(r[0], r["licenses"]) for r in found] == [(1, ["MIT"]), (4, ["CC-BY-NC-4.0"])]


def test_every_license_rule_finds_its_notice(spark):
    gnu = ("Copyright (C) 2020 A. Holder\n\nThis {0} is free software{4} you can redistribute it and/or modify it under the terms of the GNU {1} "
           "Public License as published by the Free Software Foundation{2} {3}\n\nThis {0} is distributed in the hope that it will be "
           "useful, but WITHOUT ANY WARRANTY; without even the implied warranty of MERCHANTABILITY.")
    notices = [(f"{name}-{kind}", gnu.format("library" if name[0] == "L" else "program", title, mark, which.format(version), start))
               for name, title, version in [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
                                            ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"),
                                            ("AGPL-3.0", "Affero General", "3")]
               for kind, which in [("or-later", "either version {} of the License, or (at your option) any later version."),
                                   ("only", "version {} of the License.")]
               for mark, start in [(",", ":"), (";", ";")]]
    bsd = ("Copyright (c) 2020, A Holder\n\nRedistribution and use in source and binary forms, with or without modification, are permitted "
           "provided that the following conditions are met:\n\n1. Redistributions of source code must retain the above copyright notice, "
           "this list of conditions and the following disclaimer.\n\n2. Redistributions in binary form must reproduce the above copyright "
           "notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided with the "
           "distribution.\n\n")
    names = ("Neither the name of {} nor the names of its contributors may be used to endorse or promote products derived from this "
             "software without specific prior written permission.\n\n")
    end = "THIS SOFTWARE IS PROVIDED \"AS IS\"."
    notices += [
        ("BSD-2-Clause", bsd + end), ("BSD-3-Clause", bsd + "3. " + names.format("the copyright holder") + end),
        ("BSD-3-Clause", (bsd + "3. " + names.format("Holder Inc.") + end + "\n\n") * 2),
        ("BSD-4-Clause", bsd + "3. All advertising materials mentioning features or use of this software must display the following "
         "acknowledgement: This product includes software developed by A Holder.\n\n4. " + names.format("A Holder") + end),
        ("MIT", "MIT License\n\nCopyright (c) 2020 A Holder\n\nPermission is hereby granted, free of charge, to any person obtaining a copy "
         "of this software and associated documentation files (the \"Software\"), to deal in the Software without restriction, including "
         "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, "
         "and to permit persons to whom the Software is furnished to do so, subject to the following conditions:\n\nThe above copyright "
         "notice and this permission notice shall be included in all copies or substantial portions of the Software."),
        ("Apache-2.0", "Copyright 2020 A Holder\n\nLicensed under the Apache License, Version 2.0 (the \"License\"); you may not use this "
         "file except in compliance with the License. You may obtain a copy of the License at"),
        ("ISC", "Copyright (c) 2020 A Holder\n\nPermission to use, copy, modify, and/or distribute this software for any purpose with or "
         "without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
        ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
         "distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/."),
        ("Zlib", "1. The origin of this software must not be misrepresented; you must not claim that you wrote the original software.\n"
         "2. Altered source versions must be plainly marked as such, and must not be misrepresented as being the original software."),
        ("Unlicense", "This is free and unencumbered software released into the public domain."),
        ("BSL-1.0", "Distributed under the Boost Software License, Version 1.0. (See accompanying file LICENSE_1_0.txt)"),
        ("MIT", "Released under the MIT License."), ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
        ("GPL-3.0-only", "Licensed under the GNU General Public License, version 3."),
        ("GPL-2.0-only", "This work is licensed under the GNU General Public License, version 2."),
        *[(f"CC-{kind}-4.0", f"Licensed under CC {kind} 4.0.") for kind in ("BY", "BY-SA", "BY-NC")]]
    # As in the comment at the top of a source file.
    rows = [(i, "\n".join(" * " + line for part in text.split("\n") for line in textwrap.wrap(part, 72) or [""]))
            for i, (_, text) in enumerate(notices)]
    rows.append((len(rows), bsd + names.format("A Holder") + end + "\n\n" + bsd + end))
    found = find_licenses(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [r["licenses"] for r in found] == [[name] for name, _ in notices] + [["BSD-2-Clause", "BSD-3-Clause"]]
    chains = ["|".join(["", *r["sentences"], ""]) for r in found]
    assert [ids for _, ids in RULES if not any("|".join(["", *ids, ""]) in chain for chain in chains)] == []


def test_archives_round_trip(spark, tmp_path):
    head = b"HTTP/1.1 200 OK\r\n\r\n"
    pages = [b"<p>one</p>\r\n\r\nWARC/1.0\r\n", b"", b"<p>one</p>\r\n\r\nWARC/1.0\r\n", "é\n".encode(), b""]
    block = b"2 0 Test\nURL IP-address\n"
    arc = b"filedesc://t.arc 0.0.0.0 20240101000000 text/plain %d\n" % len(block) + block + b"\n" + b"".join(
        b"http://h.example/a %d 192.0.2.1 20240305140311 text/html 200 - - 0 t.arc %d\n" % (i, len(head + p)) + head + p + b"\n"
        for i, p in enumerate(pages))
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "t.arc.gz").write_bytes(gzip.compress(arc))
    records = archives.read_arc(spark, str(tmp_path / "in")).selectExpr("*", "cast(split(url, ' ')[1] as long) as key")
    archives.write_warc(records, str(tmp_path / "out"))
    found = archives.read_warc(spark, str(tmp_path / "out")).orderBy("key").collect()
    assert [(r["record_type"], r["refers_to"], r["payload_bytes"]) for r in found] == [
        ("response", None, len(pages[0])), ("response", None, 0), ("revisit", "0", len(pages[0])), ("response", None, 3), ("revisit", "1", 0)]
    assert all(r["payload"] == p and r["payload_digest"] == archives.payload_digest(p)
               for r, p in zip(found, pages) if r["record_type"] == "response")
