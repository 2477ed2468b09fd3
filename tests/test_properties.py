"""Column expressions against plain Python models of the same rules."""

import random
import re
import unicodedata

from hypothesis import given, settings, strategies as st
from pyspark.sql import functions as F

from adlens.functions.geohash import GEOHASH_ALPHABET, with_geohash
from adlens.functions.text import lenient_double, lenient_int, nonblank

# Code points the JVM counts as white space: tab to carriage return, the
# four separators U+001C-U+001F, space, and the Unicode space separators
# other than the no-break ones (U+00A0, U+2007, U+202F), plus the line and
# paragraph separators.
JVM_WHITESPACE = {chr(c) for c in [*range(0x09, 0x0E), *range(0x1C, 0x21), 0x1680, *range(0x2000, 0x2007),
                                   *range(0x2008, 0x200B), 0x2028, 0x2029, 0x205F, 0x3000]}


def model_int(s: str) -> int:
    """Integer.parseInt with failures as 0."""
    body = s[1:] if s[:1] in "+-" else s
    if not body or not all(unicodedata.category(ch) == "Nd" and ord(ch) <= 0xFFFF for ch in body):
        return 0
    value = int("".join(str(unicodedata.decimal(ch)) for ch in body))
    value = -value if s[:1] == "-" else value
    return value if -(2**31) <= value < 2**31 else 0


def model_double(s: str) -> float:
    """Double.parseDouble (decimal forms) with failures as 0.0."""
    t = s.strip("".join(chr(c) for c in range(0x21)))
    if re.fullmatch(r"[+-]?(([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?)[fFdD]?", t):
        return float(t.rstrip("fFdD"))
    return 0.0


def model_geohash(lon: float, lat: float, precision: int = 8) -> str:
    lo = [-180.0, 180.0]
    la = [-90.0, 90.0]
    bits = []
    for k in range(5 * precision):
        rng, v = (lo, lon) if k % 2 == 0 else (la, lat)
        mid = (rng[0] + rng[1]) / 2
        if v >= mid:
            bits.append(1)
            rng[0] = mid
        else:
            bits.append(0)
            rng[1] = mid
    return "".join(GEOHASH_ALPHABET[int("".join(map(str, bits[i:i + 5])), 2)] for i in range(0, len(bits), 5))


number_text = st.one_of(
    st.integers(min_value=-(2**33), max_value=2**33).map(str),
    st.text(alphabet="0123456789+-. eEdDfx１٣", max_size=8),
    st.floats(allow_nan=False, allow_infinity=False, width=32).map(repr),
)


@settings(max_examples=1, deadline=None)
@given(st.lists(number_text, min_size=200, max_size=200))
def test_numbers_match_the_jvm_rules(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    got = df.select("s", lenient_int(F.col("s")).alias("i"), lenient_double(F.col("s")).alias("d")).collect()
    for r in got:
        assert r["i"] == model_int(r["s"]), r["s"]
        assert r["d"] == model_double(r["s"]), r["s"]


def test_blank_matches_jvm_whitespace(spark):
    chars = sorted(JVM_WHITESPACE | {"a", "x", "\u00a0", "\u2007", "\u202f", "\u200b"})
    df = spark.createDataFrame([(c,) for c in chars], "s string")
    for r in df.select("s", nonblank(F.col("s")).alias("nb")).collect():
        assert r["nb"] == (r["s"] not in JVM_WHITESPACE), repr(r["s"])


def test_geohash_matches_bisection(spark):
    rng = random.Random(5)
    pts = [(rng.uniform(73, 135), rng.uniform(3, 54)) for _ in range(3000)]
    pts += [(round(rng.uniform(-180, 180), rng.randrange(0, 8)), round(rng.uniform(-90, 90), rng.randrange(0, 8))) for _ in range(2000)]
    pts += [(x / 8, y / 8) for x in range(584, 1080, 37) for y in range(24, 432, 29)]
    df = spark.createDataFrame(pts, "lon double, lat double")
    for r in with_geohash(df, "lon", "lat").collect():
        assert r["geohash"] == model_geohash(r["lon"], r["lat"]), (r["lon"], r["lat"])
