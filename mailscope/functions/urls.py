"""URL parts and link heuristics as column expressions.

Parts are cut with regular expressions rather than a URL parser, so odd
characters (``|``, ``_`` in hosts, stray brackets) never make a row fail.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions import patterns as P
from mailscope.functions.text import _c

LONG_PATH = 100
FINDINGS = ["suspicious_keywords", "long_path", "embedded_credentials"]


def scheme(url) -> Column:
    return F.regexp_extract(_c(url), P.SCHEME, 1)


def authority(url) -> Column:
    return F.regexp_extract(_c(url), P.AUTHORITY, 1)


def path(url) -> Column:
    """Path up to the first ? or #, without a final ;params segment."""
    return F.regexp_replace(F.regexp_extract(_c(url), P.PATH, 1), P.PARAMS, "")


def _host_port(auth: Column) -> Column:
    return F.regexp_replace(auth, r"^.*@", "")


def host(url) -> Column:
    """Authority without user info, port and IPv6 brackets, lower-cased."""
    hp = _host_port(authority(url))
    no_port = F.regexp_replace(hp, r":[0-9]+$", "")
    return F.lower(F.regexp_replace(no_port, r"^\[(.*)\]$", "$1"))


def port(url) -> Column:
    hp = _host_port(authority(url))
    digits = F.regexp_extract(hp, r":([0-9]+)$", 1)
    return F.when(digits != "", digits.try_cast("int"))


def findings(url) -> Column:
    """Heuristic findings of a link, in fixed order, only those that hold."""
    u = _c(url)
    return F.array_compact(F.array(
        F.when(F.lower(u).rlike(P.KEYWORDS), F.lit("suspicious_keywords")),
        F.when(F.length(path(u)) > LONG_PATH, F.lit("long_path")),
        F.when(authority(u).contains("@"), F.lit("embedded_credentials")),
    ))
