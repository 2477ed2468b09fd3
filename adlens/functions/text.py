"""String tests, splitting and lenient number parsing.

The log's producers are JVM programs, so "blank" and "a number" follow the
JVM's rules: white space is ``Character.isWhitespace`` (tab and U+3000 count,
no-break spaces do not); an int is an optional sign and decimal digits of any
script within 32-bit range; a double is the ``Double.parseDouble`` grammar
after trimming control characters and spaces.  Anything else parses as 0.
"""

from __future__ import annotations

import re
import unicodedata

from pyspark.sql import Column
from pyspark.sql import functions as F

# Any character that is not JVM white space.
_NON_WHITESPACE = r"\P{javaWhitespace}"


def nonblank(c: Column) -> Column:
    """True when ``c`` holds at least one non-white-space character; NULL is blank."""
    return F.coalesce(c.rlike(_NON_WHITESPACE), F.lit(False))


def is_blank(c: Column) -> Column:
    """True for NULL, '' and strings made only of white space."""
    return ~nonblank(c)


def _unicode_decimal_digits() -> tuple[str, str]:
    """Every non-ASCII decimal digit of one UTF-16 unit, as the JVM reads them, and its ASCII value, derived from the
    Unicode database, so that digits of any script parse like 0-9."""
    src, dst = [], []
    for code in range(0x80, 0x10000):
        ch = chr(code)
        if unicodedata.category(ch) == "Nd":
            src.append(ch)
            dst.append(str(unicodedata.decimal(ch)))
    return "".join(src), "".join(dst)


_DIGITS_FROM, _DIGITS_TO = _unicode_decimal_digits()

_INT_PATTERN = r"^[+-]?[0-9]+\z"

# Decimal or hexadecimal floating-point literal, NaN or Infinity, with an
# optional type suffix, as the JVM's double parser accepts them.
_DOUBLE_PATTERN = (
    r"^[+-]?(NaN|Infinity|"
    r"(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?)|"
    r"(0[xX]([0-9a-fA-F]+[.]?[0-9a-fA-F]*|[.][0-9a-fA-F]+)[pP][+-]?[0-9]+[fFdD]?))\z"
)

# Characters the JVM's trim removes: every code point up to and including space.
_EDGE_CONTROL = r"^[\x00-\x20]+|[\x00-\x20]+$"


def parse_int(c: Column) -> Column:
    """Text as a 32-bit int the JVM way; NULL if unparsable or out of range.

    Surrounding spaces make the text unparsable (' 1'), a sign is allowed
    ('+1' is 1) and leading zeros are ignored ('007' is 7)."""
    digits = F.translate(c, _DIGITS_FROM, _DIGITS_TO)
    return F.when(digits.rlike(_INT_PATTERN), digits.try_cast("int"))


def lenient_int(c: Column) -> Column:
    """``parse_int``, with 0 for what does not parse."""
    return F.coalesce(parse_int(c), F.lit(0))


def parse_double(c: Column) -> Column:
    """Text as a double the JVM way; NULL if unparsable.

    Surrounding spaces are trimmed, exponents and a d/f suffix are allowed;
    lower-case 'nan' and 'inf' are not numbers."""
    trimmed = F.regexp_replace(c, _EDGE_CONTROL, "")
    return F.when(trimmed.rlike(_DOUBLE_PATTERN), trimmed.try_cast("double"))


def lenient_double(c: Column) -> Column:
    """``parse_double``, with 0.0 for what does not parse."""
    return F.coalesce(parse_double(c), F.lit(0.0))


def split_keep_empties(c: Column, delimiter: str) -> Column:
    """Split on a literal delimiter keeping every empty field, trailing ones too."""
    return F.split(c, re.escape(delimiter), -1)


def split_drop_trailing(c: Column, delimiter: str) -> Column:
    """Split on a literal delimiter, dropping trailing empty fields as the JVM's
    ``String.split`` does.  A string of only delimiters gives an empty array;
    the empty string gives one empty field."""
    d = re.escape(delimiter)
    stripped = F.regexp_replace(c, f"({d})+\\z", "")
    return (
        F.when(c == F.lit(""), F.array(F.lit("")))
        .when(stripped == F.lit(""), F.array().cast("array<string>"))
        .otherwise(F.split(stripped, d, -1))
    )


def utf16_length(c: Column) -> Column:
    """Length in UTF-16 code units, the JVM's ``String.length``: characters
    outside the Basic Multilingual Plane, such as emoji, count twice."""
    return (F.octet_length(F.encode(c, "UTF-16BE")) / 2).cast("int")
