"""Lenient, never-throwing parsing of text fields into numbers and times."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign and decimal digits, nothing else.
INT_PATTERN = r"^[+-]?[0-9]+\z"
# A plain decimal number: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def int_or_zero(c: Column | str) -> Column:
    """32-bit integer if the text is a whole number that fits, else 0.

    Spaces, fractions and overflow all give 0, as a strict integer parser would."""
    c = _col(c)
    return F.coalesce(F.when(c.rlike(INT_PATTERN), c.try_cast("int")), F.lit(0))


def whole_long(c: Column | str) -> Column:
    """64-bit integer if the text is a whole number that fits, else NULL."""
    c = _col(c)
    return F.when(c.rlike(INT_PATTERN), c.try_cast("bigint"))


def double_or_zero(c: Column | str) -> Column:
    """Finite double parsed from the text (surrounding spaces allowed), else 0."""
    c = _col(c)
    v = F.trim(c).try_cast("double")
    return F.when(v.isNotNull() & ~F.isnan(v) & (F.abs(v) != F.lit(float("inf"))), v) \
        .otherwise(F.lit(0.0))


def decimal_number(c: Column | str, precision: int = 38, scale: int = 6) -> Column:
    """Exact decimal parsed from plain decimal text, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def json_object(text: Column, schema: str, corrupt: str = "_corrupt_record") -> Column:
    """The struct that ``text`` holds as one JSON object and nothing else; NULL, or a value
    in its field ``corrupt``, if it doesn't.  ``schema`` lists the fields, that one included.

    A parser stops at an object's end.  The text is therefore read as the only element of a
    list, which more text after the object breaks, unless that text closes the list itself:
    where there is a bracket, a digest of the text must follow it in a second list."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": corrupt, "allowSingleQuotes": "false"}
    found = F.from_json(F.concat(F.lit("["), text, F.lit("]")), f"array<struct<{schema}>>", options)
    seal = F.md5(text)
    sealed = F.from_json(F.concat(F.lit("["), text, F.lit(',"'), seal, F.lit('"]')), "array<string>", {"allowSingleQuotes": "false"})
    whole = F.when(text.contains("]"), (F.size(sealed) == 2) & (F.get(sealed, F.lit(1)) == seal)).otherwise(F.lit(True))
    return F.get(F.filter(F.array(found), lambda x: (F.size(x) == 1) & whole), 0)[0]


def millis17(c: Column | str) -> Column:
    """Epoch milliseconds (UTC) of a 17-digit ``yyyyMMddHHmmssSSS`` text.

    Built with ``try_make_timestamp`` so an impossible date gives NULL and the
    session time zone plays no part."""
    c = _col(c)
    ts = F.try_make_timestamp(
        F.substring(c, 1, 4).cast("int"), F.substring(c, 5, 2).cast("int"),
        F.substring(c, 7, 2).cast("int"), F.substring(c, 9, 2).cast("int"),
        F.substring(c, 11, 2).cast("int"),
        (F.substring(c, 13, 2).cast("int") + F.substring(c, 15, 3).cast("int") / 1000)
        .cast("decimal(8,6)"),
        F.lit("UTC"))
    return F.when(c.rlike(r"^[0-9]{12}[0-5][0-9]{4}\z"), F.unix_millis(ts))


def seconds19(c: Column | str) -> Column:
    """Epoch seconds of a ``yyyy-MM-dd HH:mm:ss`` text read as UTC, else NULL."""
    c = _col(c)
    digits = F.concat(F.translate(c, "-: ", ""), F.lit("000"))
    return F.when(c.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"),
                  F.floor(millis17(digits) / 1000))


MONTHS = ["Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec"]
_ACCESS_TIME = ("^([0-9]{2})/(" + "|".join(MONTHS) + ")/([0-9]{4}):([0-9]{2}):([0-5][0-9]):([0-5][0-9]) "
                r"([+-])(0[0-9]|1[0-8])([0-5][0-9])\z")


def access_time(c: Column | str) -> Column:
    """The instant of an access-log time such as ``07/Mar/2026:16:05:49 -0800``, else NULL."""
    c = _col(c)

    def part(i: int) -> Column:
        return F.regexp_extract(c, _ACCESS_TIME, i)

    month = F.array_position(F.array(*map(F.lit, MONTHS)), part(2))
    local = F.try_make_timestamp(part(3).try_cast("int"), month.cast("int"), part(1).try_cast("int"), part(4).try_cast("int"),
                                 part(5).try_cast("int"), part(6).try_cast("decimal(8,6)"), F.lit("UTC"))
    offset = (part(8).try_cast("int") * 60 + part(9).try_cast("int")) * 60 * F.when(part(7) == "-", -1).otherwise(1)
    return F.timestamp_seconds(F.unix_seconds(local) - offset)


def strip_trailing(c: Column | str, sep: str) -> Column:
    """Drop trailing separators, as a split that discards trailing empties would."""
    if len(sep) == 1:
        return F.rtrim(_col(c), F.lit(sep))
    # Searched from the front of the reversed text, a long run costs one pass.
    front = "^(?:" + re.escape(sep[::-1]) + ")+"
    return F.reverse(F.regexp_replace(F.reverse(_col(c)), front, ""))
