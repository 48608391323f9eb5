"""Text clean-up expressions."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

# Cell texts that CSV readers treat as missing values (the pandas 2.x defaults).
NA_TOKENS: tuple[str, ...] = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

# Every character with the Unicode White_Space property.
WHITE_SPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Variant country spellings found in client files and their normalised names.
COUNTRY_FIXES: dict[str, str] = {"Netherland": "Netherlands", "UK": "United Kingdom"}


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def na_to_null(c: Column | str, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """Null when the cell equals a missing-value token exactly (case-sensitive, untrimmed)."""
    c = _col(c)
    return F.when(c.isin(*tokens), F.lit(None)).otherwise(c)


def strip_text(c: Column | str) -> Column:
    """Remove leading and trailing Unicode white space; inner characters and null are kept."""
    return F.trim(_col(c), F.lit(WHITE_SPACE))


def normalize_email(c: Column | str) -> Column:
    """Strip and lower-case an email address without validating it."""
    return F.lower(strip_text(c))


def map_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values case-sensitively; values not in ``mapping`` pass through."""
    c = _col(c)
    if not mapping:
        return c
    items = list(mapping.items())
    first_key, first_value = items[0]
    expr = F.when(c == F.lit(first_key), F.lit(first_value))
    expr = reduce(lambda acc, kv: acc.when(c == F.lit(kv[0]), F.lit(kv[1])), items[1:], expr)
    return expr.otherwise(c)


def blank_to_null(c: Column | str, tokens: Iterable[str] = NA_TOKENS) -> Column:
    """Null for text that is empty or a missing-value token (used after cleaning)."""
    return na_to_null(c, tokens)
