"""Find personal data in texts: email and IP addresses, card and phone numbers.

Patterns find the well-formed cases. A linear-chain conditional random field over word
shapes adds those that are written in other ways, such as a phone number without a
country code. It learns from the short labelled table below.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mailscope.llm.words import Chunk, chunks, words
from mailscope.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
TAGS = ("other", *KINDS)

# Invented sentences with reserved example values. Personal data is in brackets after its kind.
LABELLED = """
Call me at [phone 555-0142] after lunch
My number is [phone (212) 555-0188] and the office has [phone (212) 555-0190]
Phone [phone 212-555-0175] or fax [phone 212-555-0176]
Reach the desk at [phone 212.555.0133] today
You can ring [phone 020 7946 0123] from abroad
Dial [phone 0044 20 7946 0958] for help
Text [phone (646) 555-0101] when you arrive
Her mobile is [phone 917-555-0119] I think
Write to [email root@localhost] for access
Mail [email admin@intranet] or [email jane.doe@mailhost] about it
Ask [email build7@buildserver] for logs
Traffic came from [ip 2001:db8::1] and [ip 2001:db8:0:1::25] last night
The host [ip fe80::1ff:fe23:4567:890a] did not answer
The year 2021 was better than 2020 for us
Version 4.0 replaces 3.12 and 2.0.1 soon
We sold 1,250 units at 19.99 in 2023
The order 5927243074273351 was sent on 2024-03-05
Account 4689387053447877 and 0558474048242795 are numbers
token = "2100a60029d9170a161913d4d019930026318f5d" is a key
The hash is 8ef5f278dec875d2b96fdf291615913d21aee5ca here
Meet at 10:30 or 14:45 in room 12
Page 7 of 350 and chapter 3 end here
The score was 3-2 and then 21-19 overall
Between 1990-1995 and 2001-2004 it grew
Call 911 or 112 in an emergency
Order 555-0142 was sent
Invoice 555-0190 is due
Part 212-555-0117 fits the pump
Ticket (212) 555-0104 is closed
Section 4.2 and table 15 list 1000000 rows
It costs $45 or 38% of the 120 budget
On 05/03/2024 we shipped 24 boxes
Follow @news and @daily for more
The part A4-2231 fits model X200 and B12
Released at 12:45:30 on day 6
ISBN 978-3-16-148410-0 is a book
The file v1.2.3-beta4 has 88 lines
""".strip().split("\n")

_DIGIT_OR_AT = np.isin(np.arange(256), np.frombuffer(b"0123456789@", np.uint8))
_FIRST_BYTE = (np.arange(256) < 128) | (np.arange(256) >= 192)
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
# An address or number never starts inside a run of digits that was tried before.
_IP = re.compile(r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")


def _luhn(digits: str) -> bool:
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > done and text[begin - 1] in _LOCAL:
            begin -= 1
        domain = _DOMAIN.match(text, at + 1) if begin < at else None
        if domain:
            yield begin, domain.end()
        # What follows a failed at sign cannot use it, so nothing before it counts any more.
        done = domain.end() if domain else at + 1
        at = text.find("@", done)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """Well-formed personal data as (index in ``KINDS``, begin, end), by kind and position."""
    found = [(0, *span) for span in _emails(text)]
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (part.lstrip("0") for part in m[0].split(".")))]
    digits = {m.span(): re.sub("[^0-9]", "", m[0]) for m in _CARD.finditer(text)}
    found += [(2, *span) for span, d in digits.items() if 16 <= len(d) <= 19 and _luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 8 <= sum(c.isdigit() for c in m[0]) <= 15]
    return found


class Field(NamedTuple):
    """Weights of a linear-chain field: by feature and tag, and from tag to tag."""

    features: dict[str, int]
    emission: np.ndarray
    transition: np.ndarray


class Run(NamedTuple):
    """Shapes of neighbouring words with a digit or at sign, and the plain words beside them."""

    shapes: list[str]
    beside: list[str]


def _shape(word: str) -> str:
    """The word with runs of digits as their length, runs of letters as a letter, and marks as they are."""
    word = word.strip(".,;:!?\"'")
    return re.sub(r"[0-9]+|[^\W\d_]+", lambda m: str(min(len(m[0]), 9)) if m[0][0].isdigit() else "a", word)


def _beside(before: list[str], after: list[str]) -> list[str]:
    """Features of up to two plain words before a run and one after it."""
    return [f"{side} {word.strip('.,;:!?').lower()}" for side, found in (("left", before[-2:]), ("right", after[:1])) for word in found]


def _describe(run: Run) -> list[list[str]]:
    """Features of each word: its shape, its marks, the shapes beside it, and the words beside the run."""
    around = ["", *run.shapes, ""]
    return [["shape " + s, "marks " + re.sub(r"[0-9a]+", "x", s), "before " + around[i], "after " + around[i + 2],
             "all", *run.beside] for i, s in enumerate(run.shapes)]


def _candidate(word: str) -> bool:
    return any(c in "0123456789@" for c in word)


def _runs_of_examples() -> tuple[list[Run], list[list[int]]]:
    """Runs of the labelled table, and the tags of their words."""
    runs, tags = [], []
    for line in LABELLED:
        tagged = []
        for part in re.findall(r"\[\w+ [^\]]+\]|\S+", line):
            kind, _, rest = part[1:-1].partition(" ") if part[0] == "[" else ("other", "", part)
            tagged += [(word, TAGS.index(kind)) for word in rest.split()]
        parts = [(picked, list(part)) for picked, part in groupby(tagged, lambda x: _candidate(x[0]))]
        for before, (picked, part), after in zip([(0, []), *parts], parts, [*parts[1:], (0, [])]):
            if picked:
                runs.append(Run([_shape(w) for w, _ in part], _beside([w for w, _ in before[1]], [w for w, _ in after[1]])))
                tags.append([tag for _, tag in part])
    return runs, tags


def train_field(rounds: int = 300, rate: float = 0.3, decay: float = 0.02) -> Field:
    """Fit the field to the labelled table by gradient steps on its likelihood."""
    runs, tags = _runs_of_examples()
    described = [_describe(run) for run in runs]
    features = {f: i for i, f in enumerate(sorted({f for run in described for word in run for f in word}))}
    emission, transition = np.zeros((len(features), len(TAGS))), np.zeros((len(TAGS), len(TAGS)))
    seen = [np.full(x.shape, 1e-3) for x in (emission, transition)]
    for _ in range(rounds):
        slopes = [decay * emission, decay * transition]
        for run, truth in zip(described, tags):
            at = [[features[f] for f in word] for word in run]
            local = np.array([emission[a].sum(axis=0) for a in at])
            forward, backward = [local[0]], [np.zeros(len(TAGS))]
            for row in local[1:]:
                forward.append(row + np.logaddexp.reduce(forward[-1][:, None] + transition, axis=0))
            for row in local[:0:-1]:
                backward.append(np.logaddexp.reduce(transition + row + backward[-1], axis=1))
            backward.reverse()
            total = np.logaddexp.reduce(forward[-1])
            for i, a in enumerate(at):
                share = np.exp(forward[i] + backward[i] - total)
                share[truth[i]] -= 1
                np.add.at(slopes[0], a, share)
                if i:
                    pair = np.exp(forward[i - 1][:, None] + transition + local[i] + backward[i] - total)
                    pair[truth[i - 1], truth[i]] -= 1
                    slopes[1] += pair
        for known, slope, past in zip((emission, transition), slopes, seen):
            past += slope**2
            known -= rate * slope / np.sqrt(past)
    return Field(features, emission, transition)


def decode(field: Field, runs: list[Run]) -> list[np.ndarray]:
    """The likeliest tags of each run's words (Viterbi), for runs of like length at once."""
    out: list[np.ndarray] = [np.zeros(0, int)] * len(runs)
    sizes = [len(run.shapes) for run in runs]
    order = sorted(range(len(runs)), key=sizes.__getitem__)
    while order:
        longest = sizes[order[-1]]
        part = [i for i in order[-max(1, 100_000 // max(1, longest)):] if sizes[i] * 2 >= longest]
        del order[len(order) - len(part):]
        local = np.zeros((len(part), longest, len(TAGS)))
        for row, i in enumerate(part):
            for at, names in enumerate(_describe(runs[i])):
                local[row, at] = sum(field.emission[field.features[f]] for f in names if f in field.features)
        best, back = local[:, 0], []
        length = np.array([sizes[i] for i in part])
        for at in range(1, longest):
            ways = best[:, :, None] + field.transition
            back.append(ways.argmax(axis=1))
            ahead = ways.max(axis=1) + local[:, at]
            best = np.where((at < length)[:, None], ahead, best)
        tags = np.zeros((len(part), longest), int)
        last = best.argmax(axis=1)
        tags[np.arange(len(part)), length - 1] = last
        for at in range(longest - 1, 0, -1):
            last = np.where(at < length, back[at - 1][np.arange(len(part)), last], last)
            tags[:, at - 1] = np.where(at < length, last, tags[:, at - 1])
        for row, i in enumerate(part):
            out[i] = tags[row, :length[row]]
    return out


class Place(NamedTuple):
    """A run of words with a digit or at sign: its text, its words' positions, and from where to where the words beside it reach."""

    text: int
    words: list[tuple[int, int]]
    begin: int
    end: int


def _word_runs(chunk: Chunk) -> Iterator[Place]:
    found = words(chunk)
    sums = np.concatenate(([0], np.cumsum(_DIGIT_OR_AT[chunk.data])))
    marked = sums[found.ends] > sums[found.starts]
    picked = np.flatnonzero(marked)
    if not len(picked):
        return
    place = np.concatenate(([0], np.cumsum(_FIRST_BYTE[chunk.data])))
    text = np.searchsorted(found.bounds, picked, "right") - 1
    cuts = np.flatnonzero((np.diff(picked) > 1) | (np.diff(text) > 0)) + 1
    for part in np.split(np.arange(len(picked)), cuts):
        i, first, last = text[part[0]], picked[part[0]], picked[part[-1]]
        low, high = first, last
        while low > max(found.bounds[i], first - 2) and not marked[low - 1]:
            low -= 1
        if last + 1 < found.bounds[i + 1]:
            high += 1
        begins, ends = (place[x] - place[chunk.texts[i]] for x in (found.starts[low:high + 1], found.ends[low:high + 1]))
        inside = slice(first - low, last - low + 1)
        yield Place(int(i), list(zip(begins[inside].tolist(), ends[inside].tolist())), int(begins[0]), int(ends[-1]))


def _added(field: Field, texts: dict[int, str], runs: list[Place],
           base: dict[int, list[tuple[int, int, int]]]) -> dict[int, list[tuple[int, int, int]]]:
    """Spans that the field finds where no pattern matched."""
    out: dict[int, list[tuple[int, int, int]]] = {}
    tags = decode(field, [Run([_shape(texts[i][a:b]) for a, b in run],
                              _beside(texts[i][begin:run[0][0]].split(), texts[i][run[-1][1]:end].split())) for i, run, begin, end in runs])
    for (i, run, *_), found in zip(runs, tags):
        edges = np.flatnonzero(np.diff(found)) + 1
        for part in np.split(np.arange(len(run)), edges):
            begin, end = run[part[0]][0], run[part[-1]][1]
            word = texts[i][begin:end]
            begin += len(word) - len(word.lstrip(".,;:!?\"'"))
            end -= len(word) - len(word.rstrip(".,;:!?\"'"))
            if found[part[0]] and begin < end and all(end <= a or begin >= b for _, a, b in base[i]):
                out.setdefault(i, []).append((int(found[part[0]]) - 1, begin, end))
    return out


def _written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for k, a, b in sorted(spans))


def _finder(field: Field) -> Callable:
    names = ["doc", *[f"n_{k}" for k in KINDS], "base", "spans"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in chunks(batch.column("text")):
                n = len(chunk.texts) - 1
                runs = list(_word_runs(chunk))
                texts = {i: chunk.data[chunk.texts[i]:chunk.texts[i + 1]].tobytes().decode("utf-8", "replace")
                         for i in {run.text for run in runs}}
                base = {i: pattern_spans(text) for i, text in texts.items()}
                more = _added(field, texts, runs, base)
                kinds = np.zeros((len(KINDS), n), np.int64)
                for i, spans in base.items():
                    for k, _, _ in spans:
                        kinds[k, i] += 1
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc").slice(chunk.first, n), *map(pa.array, kinds),
                     pa.array([_written(base.get(i, [])) for i in range(n)]),
                     pa.array([_written(base.get(i, []) + more.get(i, [])) for i in range(n)])], names)

    return run


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Personal data of each text as spans ``kind:begin:end`` in characters, the end exclusive.

    ``n_email``, ``n_ip``, ``n_card`` and ``n_phone`` count the matches of the patterns,
    ``base`` lists them, and ``spans`` lists these and what the field adds. Null, empty
    and blank texts have none. Every word with a digit or an at sign is looked at; a
    word without either is never part of what the field adds.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    return (docs.select(F.col(id_column).alias("doc"), F.col(text_column).alias("text"))
            .mapInArrow(_finder(train_field()),
                        f"doc {kind}, {', '.join(f'n_{k} long' for k in KINDS)}, base string, spans string")
            .withColumnRenamed("doc", id_column))


def document_personal_data(spark: SparkSession, base: str) -> DataFrame:
    """Personal data in every document."""
    found = find_personal_data(read_table(spark, base, "documents"))
    return found.select("doc_id", *[f"n_{k}" for k in KINDS], F.sha2("base", 256).alias("base_sha256"), "spans")
