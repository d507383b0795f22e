"""Parsing of raw quote text and time-zone independent dates."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Decimal text: optional sign, digits with at most one decimal point.
QUOTE_NUMBER_PATTERN = r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)$"
# Markers a series file uses for "no value on this date".
MISSING_MARKERS = (".", "")

_MICROS_PER_DAY = 86_400_000_000


def _stripped(raw: Column) -> Column:
    return F.regexp_replace(raw, r"^\s+|\s+$", "")


def quote_number(raw: Column) -> Column:
    """The decimal value of quote text, NULL for a missing marker or junk."""
    text = _stripped(raw)
    return F.when(text.rlike(QUOTE_NUMBER_PATTERN), text.cast("double"))


def is_junk(raw: Column) -> Column:
    """True for text that is neither a missing marker nor a decimal number."""
    text = _stripped(raw)
    return raw.isNotNull() & ~text.isin(*MISSING_MARKERS) & ~text.rlike(QUOTE_NUMBER_PATTERN)


def reject_junk(value: Column, junk: Column, raw: Column | None = None) -> Column:
    """``value``, or a job failure where ``junk`` is true."""
    message = F.lit("unparseable quote value") if raw is None else F.concat(
        F.lit("unparseable quote value: '"), raw, F.lit("'")
    )
    return F.when(junk, F.raise_error(message).cast("double")).otherwise(value)


def parse_quote_value(raw: Column) -> Column:
    """Percent yield from raw quote text.

    Surrounding white space is ignored; ``.`` or empty text is a missing value
    (NULL), and so is a NULL input (a tenor without a line). Any other text
    that is not a plain decimal number fails the job with an error naming the
    value, instead of silently becoming NULL.
    """
    return reject_junk(quote_number(raw), is_junk(raw), raw)


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / _MICROS_PER_DAY).cast("int"))
