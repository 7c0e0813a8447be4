"""Cell ids to and from hexadecimal text, and small time helpers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_64 = 18446744073709551616
_TWO_63 = 9223372036854775808


def _c(x) -> Column:
    return F.col(x) if isinstance(x, str) else x


def clean_code(text) -> Column:
    """Text trimmed of surrounding white space and lower-cased."""
    return F.lower(F.regexp_replace(_c(text), r"^\s+|\s+$", ""))


def is_hex_code(text) -> Column:
    """1 to 16 hex digits after cleaning."""
    return F.coalesce(clean_code(text).rlike(r"^[0-9a-f]{1,16}$"), F.lit(False))


def text_to_cell(text) -> Column:
    """Hex text (either case, spaces around) to a 64-bit id; null when malformed."""
    clean = clean_code(text)
    unsigned = F.conv(clean, 16, 10).cast("decimal(20,0)")
    two_63 = F.lit(str(_TWO_63)).cast("decimal(20,0)")
    two_64 = F.lit(str(_TWO_64)).cast("decimal(20,0)")
    signed = F.when(unsigned >= two_63, unsigned - two_64).otherwise(unsigned)
    return F.when(is_hex_code(text), signed.cast("long"))


def cell_to_text(cell_id) -> Column:
    """Canonical text: lower-case hex without leading zeros."""
    return F.lower(F.hex(_c(cell_id)))


_EPOCH = "1970-01-01 00:00:00"


def _micros_between(start, end) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def epoch_seconds(ts) -> Column:
    """Seconds since 1970-01-01 00:00 of a timestamp_ntz, as a double."""
    return _micros_between(F.lit(_EPOCH).cast("timestamp_ntz"), _c(ts)) / F.lit(1e6)


def hours_between(start, end) -> Column:
    """Hours from ``start`` to ``end`` as a double."""
    return _micros_between(_c(start), _c(end)) / F.lit(3.6e9)


def seconds_between(start, end) -> Column:
    return _micros_between(_c(start), _c(end)) / F.lit(1e6)


def ntz_literal(value) -> Column:
    """A timestamp_ntz literal from a naive datetime, built from its text.

    Going through text keeps the value independent of the Python process and
    session time zones; None gives a null literal.
    """
    if value is None:
        return F.lit(None).cast("timestamp_ntz")
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")
