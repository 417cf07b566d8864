"""Column expressions that clean scraped book fields.

All of them are built-in Spark expressions, so they run inside whole-stage code generation. The
character classes reproduce Python's ``re`` semantics for ``str`` patterns, which the cleaning
rules are defined by: Java's ``\\s`` and ``\\d`` are narrower, so they are spelled out here.
"""

from __future__ import annotations

import sys
import unicodedata
from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfmark.schemas import PRICE_LIMIT, PRICE_TYPE

# A title keeps ASCII letters, Unicode decimal digits, the marks ( ) , . # and the plain space.
TITLE_DROP_PATTERN = r"[^A-Za-z\p{Nd}(),.# ]"

# Whitespace as Python's str.isspace() sees it: tab to carriage return, the information
# separators U+001C to U+001F, next line U+0085, and all Unicode separators (categories Zs, Zl, Zp).
WHITESPACE_RUN_PATTERN = r"[\t\n\x0B\f\r\x1C-\x1F\x85\p{Z}]+"

# A price keeps Unicode decimal digits and dots only.
PRICE_DROP_PATTERN = r"[^\p{Nd}.]"

# Rating words the store converts to digit codes: 'Zero' to 'Seven' become '0' to '7'.
RATING_WORDS = ("Zero", "One", "Two", "Three", "Four", "Five", "Six", "Seven")
UNKNOWN_RATING = "8"

# Stored rating codes under the fixed policy ('0' to '9') and under the legacy table rule,
# which leaves out '6'.
RATING_CODES_FIXED = tuple("0123456789")
RATING_CODES_REFERENCE = ("0", "1", "2", "3", "4", "5", "7", "8", "9")


@lru_cache(maxsize=1)
def non_ascii_digit_table() -> tuple[str, str]:
    """Every non-ASCII Unicode decimal digit and the ASCII digit of the same value.

    Derived from the Unicode database, so a price written in, say, Arabic-Indic digits reads
    as the number it shows.
    """
    source, target = [], []
    for code in range(0x80, sys.maxunicode + 1):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            source.append(ch)
            target.append(str(unicodedata.decimal(ch)))
    return "".join(source), "".join(target)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sanitize_title(c: Column | str) -> Column:
    """Drop every character a stored title does not keep; nothing is trimmed or collapsed."""
    return F.regexp_replace(_col(c), TITLE_DROP_PATTERN, "")


def normalize_whitespace(c: Column | str) -> Column:
    """Collapse each run of Unicode whitespace to one space and trim both ends."""
    return F.trim(F.regexp_replace(_col(c), WHITESPACE_RUN_PATTERN, " "))


def price_digits(c: Column | str) -> Column:
    """The price text reduced to decimal digits (in ASCII) and dots."""
    source, target = non_ascii_digit_table()
    return F.translate(F.regexp_replace(_col(c), PRICE_DROP_PATTERN, ""), source, target)


def parse_price(c: Column | str) -> Column:
    """Read a price as a double from its digits and dots; NULL when that is not a number."""
    return price_digits(c).try_cast("double")


def round_price(c: Column | str) -> Column:
    """Round a double price to DECIMAL(7,2) with halves to even on its exact binary value.

    ``format_number`` formats the exact binary value with HALF_EVEN rounding, which is what
    Python's ``round(x, 2)`` does (2.675 gives 2.67); Spark's ``round``/``bround`` work on the
    shortest decimal form instead and differ on such values. A value of 100000 or more (or an
    infinite one) does not fit the type and gives NULL.
    """
    return F.call_function("format_number", _col(c), F.lit("0.00")).try_cast(PRICE_TYPE)


def price_too_large(price: Column | str) -> Column:
    """True when a non-NULL double price does not fit DECIMAL(7,2) after rounding."""
    p = _col(price)
    return p.isNotNull() & round_price(p).isNull()


def empty_to_null(c: Column | str) -> Column:
    """Empty text becomes NULL, as the store keeps no empty strings."""
    return F.nullif(_col(c), F.lit(""))


def byte_length(c: Column | str) -> Column:
    """UTF-8 length in bytes."""
    return F.octet_length(_col(c))


def _word_to_code(c: Column) -> Column:
    mapped = None
    for code, word in enumerate(RATING_WORDS):
        mapped = (F.when(c == word, F.lit(str(code))) if mapped is None
                  else mapped.when(c == word, F.lit(str(code))))
    return mapped


def map_rating_fixed(c: Column | str) -> Column:
    """Rating words (exact case) become '0' to '7', single ASCII digits stay, all else '8'."""
    c = _col(c)
    return (_word_to_code(c)
            .when(c.isin(*"0123456789"), c)
            .otherwise(F.lit(UNKNOWN_RATING)))


def map_rating_reference(c: Column | str) -> Column:
    """The legacy insert rule: rating words become '0' to '7', anything else '8'."""
    return _word_to_code(_col(c)).otherwise(F.lit(UNKNOWN_RATING))


def rating_in_domain(c: Column | str, policy: str = "fixed") -> Column:
    """A stored rating is NULL or one of the allowed codes of the policy."""
    codes = RATING_CODES_FIXED if policy == "fixed" else RATING_CODES_REFERENCE
    c = _col(c)
    return c.isNull() | c.isin(*codes)


def price_positive(c: Column | str) -> Column:
    """A stored price is NULL or above zero (judged on the rounded value)."""
    c = _col(c)
    return c.isNull() | (c > 0)


__all__ = [
    "PRICE_LIMIT", "RATING_WORDS", "sanitize_title", "normalize_whitespace", "price_digits",
    "parse_price", "round_price", "price_too_large", "empty_to_null", "byte_length",
    "map_rating_fixed", "map_rating_reference", "rating_in_domain", "price_positive",
]
