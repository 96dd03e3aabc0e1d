"""Scalar column functions used by the table definitions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def epoch_millis(millis: Column | str) -> Column:
    """Epoch milliseconds to a timestamp, exact to the millisecond.

    ``timestamp_millis`` works on integers, so no value passes through a
    floating-point division.
    """
    return F.timestamp_millis(_col(millis))


def unix_millis(ts: Column | str) -> Column:
    """Whole epoch milliseconds of a timestamp (truncating micros)."""
    return F.unix_millis(_col(ts).cast("timestamp"))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant, whatever the session time zone."""
    micros = F.unix_micros(_col(ts).cast("timestamp"))
    return F.date_from_unix_date(F.floor(micros / F.lit(86_400_000_000)).cast("int"))


def date_from_parts(parts: Column | str) -> Column:
    """A ``{year, month, day}`` struct to a date.

    Parts may be integers or text holding integers.  A missing part, or a
    combination that is not a calendar date (30 February, month 13), gives
    null instead of shifting to a neighbouring date.
    """
    s = _col(parts)

    def part(name: str) -> Column:
        v = s.getField(name).cast("string")
        return F.when(v.rlike(r"^-?[0-9]+$"), v.try_cast("int"))

    y, m, d = part("year"), part("month"), part("day")
    text = F.format_string("%04d-%02d-%02d", y, m, d)
    ok = y.isNotNull() & m.isNotNull() & d.isNotNull() & y.between(1, 9999)
    return F.when(ok, text.try_cast("date"))


def element_key(*parts: Column | str) -> Column:
    """Deterministic key of a nested element: lower-case hex SHA-256 of the
    compact JSON array of its parts as strings, e.g. ``["c","1641000000000","0"]``.

    A null part stays a JSON null, so its place still counts (unlike a plain
    hash of the concatenation).
    """
    items = [_col(p).cast("string") for p in parts]
    return F.sha2(F.to_json(F.array(*items)), 256)


def message_element_key(correlation_id: Column | str, ts: Column | str, position: Column | str) -> Column:
    """Key of the element at ``position`` in the message (correlation id, time)."""
    return element_key(correlation_id, unix_millis(ts), position)


def to_json_text(c: Column | str) -> Column:
    """Compact JSON text of a nested value; null stays null, empty gives ``[]``."""
    return F.to_json(_col(c))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
