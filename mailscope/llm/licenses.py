"""Recognize licences by their sentences.

Sentences are normalized to lower-case words and looked up among known licence
sentences. The identifiers found in a document, in order, are then matched against
licence rules: a licence is reported if the identifiers of one of its rules occur one
after the other. Longer rules go first and use up their sentences, so a licence that
contains another one's text is not reported as both.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.sources.tables import read_table

# Where a sentence ends: after a mark before a space or line end.
SENTENCE_END = r"(?<=[.:;!?])\s+"
# A line without letters or digits, such as the empty lines of a comment block.
BLANK_LINE = r"\n[^A-Za-z0-9\n]*\n"

# Sentences of public licence texts and notices. An identifier may have several wordings.
SENTENCES = [
    ("mit-notice", "Released under the MIT License."),
    ("mit-notice", "Licensed under the MIT License."),
    ("mit-notice", "This project is licensed under the MIT License."),
    ("mit-title", "MIT License"),
    ("mit-title", "The MIT License (MIT)"),
    ("mit-grant", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
                  "associated documentation files (the \"Software\"), to deal in the Software without restriction, "
                  "including without limitation the rights to use, copy, modify, merge, publish, distribute, "
                  "sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is "
                  "furnished to do so, subject to the following conditions:"),
    ("mit-condition", "The above copyright notice and this permission notice shall be included in all copies or "
                      "substantial portions of the Software."),
    ("apache-2.0-notice", "Licensed under the Apache License, Version 2.0."),
    ("apache-2.0-grant", "Licensed under the Apache License, Version 2.0 (the \"License\");"),
    ("apache-2.0-use", "you may not use this file except in compliance with the License."),
    ("gpl-3.0-notice", "This work is licensed under the GNU General Public License, version 3."),
    ("gpl-3.0-notice", "Licensed under the GNU General Public License, version 3."),
    ("gpl-2.0-notice", "This work is licensed under the GNU General Public License, version 2."),
    ("gpl-free", "This program is free software;"),
    ("gpl-free", "This library is free software;"),
    ("gpl-warranty", "This program is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"),
    ("gpl-warranty", "This library is distributed in the hope that it will be useful, but WITHOUT ANY WARRANTY;"),
    ("bsd-grant", "Redistribution and use in source and binary forms, with or without modification, are permitted "
                  "provided that the following conditions are met:"),
    ("bsd-source", "Redistributions of source code must retain the above copyright notice, this list of conditions "
                   "and the following disclaimer."),
    ("bsd-binary", "Redistributions in binary form must reproduce the above copyright notice, this list of conditions "
                   "and the following disclaimer in the documentation and/or other materials provided with the "
                   "distribution."),
    ("bsd-advertising", "All advertising materials mentioning features or use of this software must display the "
                        "following acknowledgement:"),
    ("bsd-names", "Neither the name of the copyright holder nor the names of its contributors may be used to endorse or "
                  "promote products derived from this software without specific prior written permission."),
    ("bsd-names", "The name of the author may not be used to endorse or promote products derived from this software without "
                  "specific prior written permission."),
    ("isc-grant", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
                  "is hereby granted, provided that the above copyright notice and this permission notice appear in all "
                  "copies."),
    ("isc-grant", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is "
                  "hereby granted, provided that the above copyright notice and this permission notice appear in all "
                  "copies."),
    # "v. 2.0." before it ends two sentences; the address has the version.
    ("mpl-grant", "This Source Code Form is subject to the terms of the Mozilla Public License, v."),
    ("mpl-2.0-copy", "If a copy of the MPL was not distributed with this file, You can obtain one at "
                     "https://mozilla.org/MPL/2.0/."),
    ("mpl-2.0-copy", "If a copy of the MPL was not distributed with this file, You can obtain one at "
                     "http://mozilla.org/MPL/2.0/."),
    ("boost-1.0-notice", "Distributed under the Boost Software License, Version 1.0."),
    ("unlicense-grant", "This is free and unencumbered software released into the public domain."),
    ("zlib-origin", "The origin of this software must not be misrepresented;"),
    ("zlib-altered", "Altered source versions must be plainly marked as such, and must not be misrepresented as being the "
                     "original software."),
    ("cc-by-4.0-notice", "Licensed under CC BY 4.0."),
    ("cc-by-sa-4.0-notice", "Licensed under CC BY-SA 4.0."),
    ("cc-by-nc-4.0-notice", "Licensed under CC BY-NC 4.0."),
]
# A licence and the sentence identifiers that must follow each other, other text between them aside.
RULES = [
    ("MIT", ["mit-notice"]), ("MIT", ["mit-grant", "mit-condition"]),
    ("Apache-2.0", ["apache-2.0-notice"]), ("Apache-2.0", ["apache-2.0-grant", "apache-2.0-use"]),
    ("GPL-3.0-only", ["gpl-3.0-notice"]), ("GPL-2.0-only", ["gpl-2.0-notice"]),
    ("BSD-2-Clause", ["bsd-grant", "bsd-source", "bsd-binary"]),
    ("BSD-3-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-names"]),
    ("BSD-4-Clause", ["bsd-grant", "bsd-source", "bsd-binary", "bsd-advertising", "bsd-names"]),
    ("ISC", ["isc-grant"]), ("MPL-2.0", ["mpl-grant", "mpl-2.0-copy"]), ("BSL-1.0", ["boost-1.0-notice"]),
    ("Unlicense", ["unlicense-grant"]), ("Zlib", ["zlib-origin", "zlib-altered"]),
    ("CC-BY-4.0", ["cc-by-4.0-notice"]), ("CC-BY-SA-4.0", ["cc-by-sa-4.0-notice"]),
    ("CC-BY-NC-4.0", ["cc-by-nc-4.0-notice"]),
]


def _add_gnu(name: str, title: str, version: str) -> None:
    """Add the notices of one GNU licence, which have a comma or a semicolon before the version."""
    terms = (f"you can redistribute it and/or modify it under the terms of the GNU {title} Public License as published by "
             "the Free Software Foundation")
    family = name.split("-")[0].lower() + "-" + title.split()[0].lower()
    SENTENCES.append((f"{family}-terms", f"{terms};"))
    for kind, which in (("or-later", f"either version {version} of the License, or (at your option) any later version."),
                        ("only", f"version {version} of the License.")):
        SENTENCES.extend([(f"{name.lower()}-{kind}", f"{terms}, {which}"), (f"version-{version}-{kind}", which)])
        RULES.extend([(f"{name}-{kind}", [f"{name.lower()}-{kind}"]),
                      (f"{name}-{kind}", [f"{family}-terms", f"version-{version}-{kind}"])])


for gnu in [("GPL-2.0", "General", "2"), ("GPL-3.0", "General", "3"), ("LGPL-2.0", "Library General", "2"),
            ("LGPL-2.1", "Lesser General", "2.1"), ("LGPL-3.0", "Lesser General", "3"), ("AGPL-3.0", "Affero General", "3")]:
    _add_gnu(*gnu)


def _normal(text: Column) -> Column:
    """Lower-case words, each after one space. Holders' names before the no-endorsement clause are left out."""
    words = F.regexp_replace(F.concat(F.lit(" "), F.lower(text)), "[^a-z0-9]+", " ")
    return F.regexp_replace(words, "^.* be used to endorse or promote ", " be used to endorse or promote ")


def _readings(sentence: Column) -> Column:
    """Normal forms of a sentence as a whole, by paragraph and by line, as titles have no full stop.

    A form that only repeats one of its own parts, say after an empty comment line, is left out.
    """
    def normal(text: Column) -> Column:
        return F.trim(_normal(text))

    def with_parts(whole: Column, parts: Column) -> Column:
        return F.when(F.array_contains(parts, whole), parts).otherwise(F.concat(F.array(whole), parts))

    paragraphs = F.transform(F.split(sentence, BLANK_LINE), lambda p: with_parts(normal(p), F.transform(F.split(p, "\n"), normal)))
    return F.when(F.contains(sentence, F.lit("\n")), with_parts(normal(sentence), F.flatten(paragraphs))).otherwise(F.array(normal(sentence)))


def find_licenses(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                  sentences: list[tuple[str, str]] = SENTENCES, rules: list[tuple[str, list[str]]] = RULES) -> DataFrame:
    """Licence sentences and licences of each document that has a known sentence.

    Returns the id, ``sentences`` (identifiers in text order, repeats included) and
    ``licenses`` (sorted; empty if no rule matches). A sentence may run over several
    lines or fill one line or paragraph without a full stop. Each wording in ``sentences``
    must be a single sentence, as texts are compared sentence by sentence. Null and empty texts have none. Rows
    that repeat an id are joined into one.
    """
    for name, wording in sentences:
        if re.search(SENTENCE_END, wording.strip()):
            raise ValueError(f"wording of {name} has more than one sentence: {wording}")
    spark = docs.sparkSession
    known = (spark.createDataFrame(sentences, "name string, wording string")
             .select("name", F.trim(_normal(F.col("wording"))).alias("normal")).distinct())
    parts = F.flatten(F.transform(F.split(F.col(text_column), SENTENCE_END), _readings))
    found = (docs.select(F.col(id_column).alias("doc"), F.posexplode(parts).alias("at", "normal"))
             .join(F.broadcast(known), "normal")
             .groupBy("doc").agg(F.sort_array(F.collect_list(F.struct("at", "name"))).alias("found"))
             .select("doc", F.col("found.name").alias("sentences")))
    table = F.array(*[F.struct(F.lit(name).alias("name"), F.lit(f"<{'><'.join(ids)}>").alias("chain"))
                      for name, ids in sorted(rules, key=lambda rule: -len(rule[1]))])
    start = F.struct(F.concat(F.lit("<"), F.array_join("sentences", "><"), F.lit(">")).alias("rest"),
                     F.array().cast("array<string>").alias("names"))
    matched = F.aggregate(table, start, lambda state, rule: F.struct(
        F.replace(state["rest"], rule["chain"], F.lit("<>")).alias("rest"),
        F.when(F.contains(state["rest"], rule["chain"]), F.array_append(state["names"], rule["name"]))
        .otherwise(state["names"]).alias("names")))
    return found.select(F.col("doc").alias(id_column), "sentences",
                        F.array_sort(F.array_distinct(matched["names"])).alias("licenses"))


def document_licenses(spark: SparkSession, base: str) -> DataFrame:
    """Licences that documents declare or contain."""
    return find_licenses(read_table(spark, base, "documents"))
