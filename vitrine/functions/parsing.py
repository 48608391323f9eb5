"""Lenient parsers: text that does not match the expected form becomes null.

Spark's own casts accept more than these parsers allow (one-digit hours,
a trailing zone, ``12d`` as a double, ``7.5`` truncated to a long), so each parser
checks the text against a strict pattern first and only then casts.

Most cells are clean: they match a pattern as they are and are cast at once.  The others are stripped and
judged in a lambda, which costs clean cells nothing and keeps the code that Spark generates for a row short
enough for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from vitrine.functions.text import _col, strip_text

# ISO date, optionally followed by a space or 'T' and HH:MM[:SS[.f{1,6}]], no zone.
TIMESTAMP_PATTERN = (
    r"^\d{4}-(0[1-9]|1[0-2])-(0[1-9]|[12]\d|3[01])"
    r"([ T]([01]\d|2[0-3]):[0-5]\d(:[0-5]\d(\.\d{1,6})?)?)?$"
)
# Optional sign, digits with an optional fraction (or a leading '.'), optional exponent.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?$"
# Optional sign followed by digits only.
INTEGER_PATTERN = r"^[+-]?\d+$"
# Forms of clean cells.  They end with the text, where $ would let a line break follow.
CLEAN_TIMESTAMP = TIMESTAMP_PATTERN[:-1] + r"\z"
CLEAN_NUMBER = r"^-?\d{1,15}(?:\.\d{1,15})?\z"
CLEAN_INTEGER = r"^-?\d+\z"

_MAX_DOUBLE = 1.7976931348623157e308


def _parse(c: Column | str, clean: str, cast: Callable[[Column], Column], judge: Callable[[Column], Column]) -> Column:
    """``cast`` of a cell that matches ``clean``, else ``judge`` of its stripped text."""
    c = _col(c)
    return F.when(c.rlike(clean), cast(c)).otherwise(F.get(F.transform(F.transform(F.array(c), strip_text), judge), F.lit(0)))


def parse_timestamp(c: Column | str) -> Column:
    """Zone-less timestamp from ISO text; anything else (or an impossible date) is null."""

    def cast(s: Column) -> Column:
        return s.try_cast("timestamp_ntz")

    return _parse(c, CLEAN_TIMESTAMP, cast, lambda s: F.when(s.rlike(TIMESTAMP_PATTERN), cast(s)))


def parse_number(c: Column | str) -> Column:
    """Nearest double of decimal text; junk, NaN, infinity and overflow are null."""

    def judge(s: Column) -> Column:
        d = F.when(s.rlike(NUMBER_PATTERN), s.try_cast("double"))
        return F.when(F.abs(d) <= F.lit(_MAX_DOUBLE), d)

    return _parse(c, CLEAN_NUMBER, lambda s: s.try_cast("double"), judge)


def parse_id(c: Column | str) -> Column:
    """64-bit integer from numeric text whose exact value is whole ('7' and '7.0' give 7)."""

    def judge(s: Column) -> Column:
        whole = F.when(s.rlike(NUMBER_PATTERN) & _is_whole(s), s.try_cast("decimal(38,0)").try_cast("bigint"))
        return F.when(s.rlike(r"^[+-]?\d+(?:\.0*)?$"), F.substring_index(s, ".", 1).try_cast("bigint")).otherwise(whole)

    return _parse(c, CLEAN_INTEGER, lambda s: s.try_cast("bigint"), judge)


def _is_whole(number: Column) -> Column:
    """Whether the exact value of decimal text is whole, however many digits it has."""
    digits = F.regexp_extract(number, r"^[+-]?(\d*)", 1)
    fraction = F.regexp_replace(F.regexp_extract(number, r"\.(\d*)", 1), "0+$", "")
    power = F.regexp_extract(number, r"[eE]([+-]?\d+)$", 1)
    exponent = F.coalesce(F.when(power != "", power.try_cast("int")), F.lit(0))
    leading = F.regexp_replace(digits, "0+$", "")
    shift = F.when(fraction == "", exponent + F.length(digits) - F.length(leading)).otherwise(exponent - F.length(fraction))
    return (shift >= 0) | ((leading == "") & (fraction == ""))


def is_integer_literal(c: Column | str) -> Column:
    """True when the stripped text is a signed integer literal that fits in 64 bits."""
    s = strip_text(c)
    return s.rlike(INTEGER_PATTERN) & s.try_cast("bigint").isNotNull()
