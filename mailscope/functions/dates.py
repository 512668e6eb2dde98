"""Parsing of the free-form date texts found in mail.

Readable forms, after trimming white space:

* ISO-8601 date and time with ``T`` or a space, optional fraction, and ``Z``,
  a numeric offset or no zone (read as UTC);
* mail-header form ``Tue, 05 Mar 2024 14:03:11 +0100`` with an optional
  weekday (not checked) and an optional trailing ``(comment)``;
* epoch seconds, only when the JSON value is a number (see ``epoch_seconds``).

Everything else, digit-only texts included, gives null. Parsing never throws.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from mailscope.functions.text import _c, strip_space

ISO_FORM = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?(Z|[+-][0-9]{2}:?[0-9]{2})?$"
ISO_ZONE = r"(Z|[+-][0-9]{2}:?[0-9]{2})$"
HEADER_WEEKDAY = r"^[A-Za-z]+,[ \t]*"
HEADER_COMMENT = r"[ \t]*\([^()]*\)$"
HEADER_FORM = r"^[0-9]{1,2} [A-Za-z]{3} [0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4}$"
HEADER_PATTERN = "d MMM yyyy HH:mm:ss Z"
OUTPUT_FORMAT = "yyyy-MM-dd'T'HH:mm:ss'Z'"


def parse_date_text(col) -> Column:
    """Timestamp of a date text, or null when it is not in a readable form.

    ISO texts without a zone are read as UTC whatever the session time zone.
    """
    text = strip_space(_c(col))
    header = F.regexp_replace(F.regexp_replace(text, HEADER_WEEKDAY, ""), HEADER_COMMENT, "")
    iso = F.when(text.rlike(ISO_ZONE), text).otherwise(F.concat(text, F.lit("Z")))
    return (F.when(text.rlike(ISO_FORM), iso.try_cast("timestamp"))
             .when(header.rlike(HEADER_FORM), F.try_to_timestamp(header, F.lit(HEADER_PATTERN))))


def epoch_seconds(number_col) -> Column:
    """Timestamp of a JSON number of epoch seconds; out of range gives null."""
    n = _c(number_col)
    in_range = n.between(-62135596800.0, 253402300799.0)
    return F.when(in_range, F.timestamp_micros((n * 1_000_000).cast("long")))


def format_utc(ts_col) -> Column:
    """An instant printed ``yyyy-MM-dd'T'HH:mm:ss'Z'``, fractions dropped.

    The instant is shifted from the session time zone to UTC before printing, so
    the text does not depend on the session setting.
    """
    return F.date_format(F.to_utc_timestamp(_c(ts_col), F.current_timezone()), OUTPUT_FORMAT)


def normalize_date_text(col) -> Column:
    """A free-form date text normalized to one UTC format, or null."""
    return format_utc(parse_date_text(col))


def utc_date(ts_col) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    return F.to_date(F.to_utc_timestamp(_c(ts_col), F.current_timezone()))
