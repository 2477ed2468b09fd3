"""SQL fragments shared by the reference statements of the jobs.

The statements say in plain SQL what each job returns, over the input tables
registered as views under their own names; the test suite runs them in
DuckDB and compares the results with the Spark jobs.
"""

from __future__ import annotations

from adlens.functions.geohash import GEOHASH_ALPHABET
from adlens.functions.text import _DIGITS_FROM, _DIGITS_TO
from adlens.schema import DEVICE_ID_PREFIXES

# JVM white space, the characters that make a string blank.
JVM_WHITESPACE_CLASS = r"[\t\n\x0B\f\r\x1C-\x1F \x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]"


def nonblank_sql(c: str) -> str:
    """SQL test that ``c`` holds a character other than JVM white space."""
    return "coalesce(regexp_matches(" + c + ", '[^" + JVM_WHITESPACE_CLASS[1:-1] + "]'), false)"


def user_id_sql(alias: str = "") -> str:
    """The row's first non-blank device id, prefixed."""
    p = f"{alias}." if alias else ""
    parts = [f"CASE WHEN {nonblank_sql(p + c)} THEN '{pre}' || {p}{c} END" for c, pre in DEVICE_ID_PREFIXES]
    return "coalesce(" + ", ".join(parts) + ")"


def id_list_sql(alias: str = "") -> str:
    """Every non-blank device id of the row, prefixed, in priority order."""
    p = f"{alias}." if alias else ""
    parts = [f"CASE WHEN {nonblank_sql(p + c)} THEN '{pre}' || {p}{c} END" for c, pre in DEVICE_ID_PREFIXES]
    return "list_filter([" + ", ".join(parts) + "], lambda x: x IS NOT NULL)"


def lenient_double_sql(c: str) -> str:
    """Text to double the JVM way (decimal literals); unparsable is 0."""
    t = f"regexp_replace({c}, '^[\\x00-\\x20]+|[\\x00-\\x20]+$', '', 'g')"
    ok = f"regexp_full_match({t}, '[+-]?(NaN|Infinity|(([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[fFdD]?))')"
    num = f"TRY_CAST(regexp_replace({t}, '[fFdD]$', '') AS DOUBLE)"
    return f"coalesce(CASE WHEN {ok} THEN {num} END, 0.0)"


def lenient_int_sql(c: str) -> str:
    """Text to a 32-bit int the JVM way; unparsable or out of range is 0."""
    t = f"translate({c}, '{_DIGITS_FROM}', '{_DIGITS_TO}')"
    return f"coalesce(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS INTEGER) END, 0)"


def utf16_length_sql(c: str) -> str:
    return f"(length({c}) + length(regexp_replace({c}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def geohash_sql(lon: str, lat: str, precision: int = 8) -> str:
    """The geohash of a point by quantising each axis and interleaving bits."""
    total = 5 * precision
    lon_bits, lat_bits = (total + 1) // 2, total // 2
    qx = f"least(greatest(CAST(floor(({lon} + 180.0) * {1 << lon_bits} / 360.0) AS BIGINT), 0), {(1 << lon_bits) - 1})"
    qy = f"least(greatest(CAST(floor(({lat} + 90.0) * {1 << lat_bits} / 180.0) AS BIGINT), 0), {(1 << lat_bits) - 1})"
    terms = []
    for k in range(total):
        axis, bits = (qx, lon_bits) if k % 2 == 0 else (qy, lat_bits)
        terms.append(f"(((({axis}) >> {bits - 1 - k // 2}) & 1) << {total - 1 - k})")
    code = "(" + " | ".join(terms) + ")"
    chars = [f"substr('{GEOHASH_ALPHABET}', CAST((({code}) >> {5 * (precision - 1 - i)}) & 31 AS INTEGER) + 1, 1)" for i in range(precision)]
    return " || ".join(chars)


def split_drop_trailing_sql(c: str, delim: str) -> str:
    """Split on a delimiter, trailing empty pieces dropped."""
    stripped = f"regexp_replace({c}, '({delim})+$', '')"
    return f"CASE WHEN {c} = '' THEN [''] WHEN {stripped} = '' THEN []::VARCHAR[] ELSE string_split({stripped}, '{delim}') END"


def cache_areas_sql(c: str) -> str:
    return f"CASE WHEN NOT {nonblank_sql(c)} THEN []::VARCHAR[] ELSE {split_drop_trailing_sql(c, ',')} END"


# The app dictionary: fields split on tabs with trailing empty fields
# dropped, six or more fields kept, the highest line number winning.
APP_DICTIONARY_SQL = """
WITH f AS (
  SELECT line_no, string_split(regexp_replace(value, '\\t+$', ''), chr(9)) AS parts,
         regexp_replace(value, '\\t+$', '') AS stripped
  FROM app_dict_lines
), kept AS (
  SELECT line_no, parts[5] AS appid, parts[2] AS appname FROM f
  WHERE stripped <> '' AND len(parts) >= 6
)
SELECT appid, arg_max(appname, line_no) AS appname FROM kept GROUP BY appid
"""
