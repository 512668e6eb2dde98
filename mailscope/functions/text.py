"""Address, label and structural text features."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions import patterns as P


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def strip_space(col) -> Column:
    """Trim white space at both ends, including tabs, line breaks and Unicode spaces."""
    return F.regexp_replace(_c(col), P.EDGE_SPACE, "")


def address_of(col) -> Column:
    """The mail address named by a sender or receiver field.

    The text inside the first ``<...>`` when present, else the whole field,
    trimmed and lower-cased; null stays null.
    """
    c = _c(col)
    inner = F.regexp_extract(c, r"<([^>]*)>", 1)
    has_angle = c.rlike(r"<[^>]*>")
    return F.lower(strip_space(F.when(has_angle, inner).otherwise(c)))


def label_value(col) -> Column:
    """A label text read as a decimal number; blank, junk and null give null.

    A cast alone would also read ``1d``, ``NaN``, ``inf`` and ``0x1p0``.
    """
    text = strip_space(_c(col))
    return F.when(text.rlike(r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"), text.try_cast("double"))


def sender_digits(col) -> Column:
    """ASCII digits in the whole sender, display name included."""
    return F.regexp_count(_c(col), F.lit("[0-9]"))


def sender_digits_unicode(col) -> Column:
    """Decimal digits of any script in the sender; 0 for a null sender."""
    return F.coalesce(F.regexp_count(_c(col), F.lit(r"\p{Nd}")), F.lit(0))


def subject_length(col) -> Column:
    """Subject length in code points."""
    return F.length(_c(col))


def subject_special(col) -> Column:
    """Characters other than ASCII letters, ASCII digits and the space."""
    return F.regexp_count(_c(col), F.lit("[^a-zA-Z0-9 ]"))


def subject_bang_dollar(col) -> Column:
    """Count of ``!`` and ``$``."""
    return F.coalesce(F.regexp_count(_c(col), F.lit("[!$]")), F.lit(0))


def body_has_quad(col) -> Column:
    """1 when the body holds a free-standing dotted quad, else 0."""
    return (_c(col).rlike(P.QUAD_CORE) & _c(col).rlike(P.QUAD)).cast("int")


def body_has_ip_link(col) -> Column:
    """1 when the body links to a dotted-quad host, else 0."""
    return F.coalesce(_c(col).rlike(P.QUAD_URL).cast("int"), F.lit(0))


def url_list(col) -> Column:
    """All links in a body, left to right with repeats; never null."""
    return F.coalesce(F.regexp_extract_all(_c(col), F.lit(P.URL), 0),
                      F.array().cast("array<string>"))


def hashed_structural_features(df):
    """The hashed recipe's five structural features and link list.

    Expects defaulted ``sender``, ``subject`` and ``body``.
    """
    return df.withColumns({
        "sender_digits": sender_digits("sender"),
        "subj_len": subject_length("subject"),
        "subj_spec": subject_special("subject"),
        "body_ip": body_has_quad("body"),
        "url_list": url_list("body"),
    }).withColumn("url_count", F.size("url_list"))


def vocab_structural_features(df):
    """The vocabulary recipe's structural features, whose definitions differ."""
    return df.withColumns({
        "sender_digits": sender_digits_unicode("sender"),
        "subj_len": subject_length("subject"),
        "subj_bang_dollar": subject_bang_dollar("subject"),
        "body_ip_url": body_has_ip_link("body"),
        "body_1000": F.substring("body", 1, 1000),
    })
