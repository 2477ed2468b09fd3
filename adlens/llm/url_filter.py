"""URL filters as one bit-parallel wildcard automaton.

Every rule names a host and a path prefix, such as ``example.com/de/``, and
fits that host and its subdomains.  Each becomes a glob over the canonical
URL ``.host?path``; no host or path can hold a question mark, so it marks
where the host ends.  All globs are packed side by side into 64-bit words and
simulated together (Shift-And): one step per character advances every pattern
of every URL in the batch, whatever the number of rules.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType


@dataclass(frozen=True)
class UrlRule:
    verdict: str  # allow or block
    host: str
    path: str  # what the URL's path must start with

    @property
    def name(self) -> str:
        return self.host + self.path

    @property
    def glob(self) -> str:
        return f"*.{self.host}?{self.path}*"


WEB_RULES = (
    UrlRule("block", "net", "/"),
    UrlRule("allow", "example.net", "/en/"),
    UrlRule("block", "example.com", "/de/"),
    UrlRule("allow", "org", "/fr/"),
)

DEFAULT_VERDICT = "allow"


class GlobAutomaton:
    """Matches texts against many globs at once; ``*`` stands for any text,
    every other character for itself.

    A pattern takes one bit for its start and one per literal character.  A
    bit followed by ``*`` keeps itself alive; the last bit means a match."""

    def __init__(self, globs: Sequence[str]) -> None:
        self.alphabet = np.array(sorted({ord(c) for g in globs for c in g if c != "*"}), dtype=np.uint32)
        start = loops = 0
        letters = [0] * (len(self.alphabet) + 1)  # the last: any other character
        self.finals, bit = [], 0
        for glob in globs:
            start |= 1 << bit
            for c in glob:
                if c == "*":
                    loops |= 1 << bit
                else:
                    bit += 1
                    letters[int(np.searchsorted(self.alphabet, ord(c)))] |= 1 << bit
            self.finals.append(bit)
            bit += 1
        self.words = max(1, -(-bit // 64))
        self.start, self.loops, self.letters = self._pack([start])[0], self._pack([loops])[0], self._pack(letters)

    def _pack(self, masks: Sequence[int]) -> np.ndarray:
        low = (1 << 64) - 1
        return np.array([[m >> 64 * w & low for w in range(self.words)] for m in masks], dtype=np.uint64)

    def matches(self, texts: Sequence[str]) -> np.ndarray:
        """Boolean matrix: which text matches which glob."""
        order = sorted(range(len(texts)), key=lambda i: -len(texts[i]))
        lengths = np.array([len(texts[i]) for i in order], dtype=np.int64)
        codes = np.frombuffer("".join(texts[i] for i in order).encode("utf-32-le", "surrogatepass"), dtype="<u4")
        if len(self.alphabet):
            letter = np.searchsorted(self.alphabet, codes)
            known = self.alphabet[np.minimum(letter, len(self.alphabet) - 1)] == codes
            letter = np.where(known, letter, len(self.alphabet))
        else:
            letter = np.zeros(len(codes), dtype=np.int64)
        first = np.cumsum(lengths) - lengths
        state = np.tile(self.start, (len(order), 1))
        for step in range(int(lengths[0]) if len(order) else 0):
            live = int(np.searchsorted(-lengths, -step, side="left"))  # texts longer than this step come first
            now = state[:live]
            moved = now << np.uint64(1)
            moved[:, 1:] |= now[:, :-1] >> np.uint64(63)
            state[:live] = (moved & self.letters[letter[first[:live] + step]]) | (now & self.loops)
        hits = np.zeros((len(order), len(self.finals)), dtype=bool)
        for i, bit in enumerate(self.finals):
            hits[order, i] = state[:, bit // 64] >> np.uint64(bit % 64) & np.uint64(1)
        return hits


def url_host(url: Column) -> Column:
    """From after the first ``://`` to the next ``/``, ``?`` or ``#``, A-Z
    lower-cased; empty for null and for text without ``://``."""
    host = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def longest_rule(host: Column, path: Column, rules: Sequence[UrlRule]) -> Column:
    """Position of the longest rule that fits, the first of equally long ones; null if none does."""
    by_length = sorted(range(len(rules)), key=lambda i: -len(rules[i].name))
    automaton = GlobAutomaton([rules[i].glob for i in by_length])
    choice = np.array(by_length, dtype=np.int32)

    @F.arrow_udf(IntegerType())
    def fitting(urls: pa.Array) -> pa.Array:
        if not len(choice):
            return pa.nulls(len(urls), pa.int32())
        hits = automaton.matches(urls.to_pylist())
        return pa.array(choice[hits.argmax(axis=1)], mask=~hits.any(axis=1))

    return fitting(F.concat(F.lit("."), host, F.lit("?"), path))


def filter_urls(
    pages: DataFrame, rules: Sequence[UrlRule], default: str = DEFAULT_VERDICT, id_col: str = "page_id", url_col: str = "url"
) -> DataFrame:
    """Judge every row of ``pages``: ``id_col``, ``host``, ``path``, the
    deciding ``rule`` (null if none fits) and ``verdict`` (``default`` then).
    A null URL has an empty host and path and gets the default."""
    parts = pages.select(F.col(id_col), url_host(F.col(url_col)).alias("host"), url_path(F.col(url_col)).alias("path"))
    judged = parts.withColumn("fits", longest_rule(F.col("host"), F.col("path"), rules))
    name = verdict = F.lit(None).cast("string")
    for i, rule in enumerate(rules):
        name = F.when(F.col("fits") == i, rule.name).otherwise(name)
        verdict = F.when(F.col("fits") == i, rule.verdict).otherwise(verdict)
    return judged.select(id_col, "host", "path", name.alias("rule"), F.coalesce(verdict, F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The web rules applied to the URL of every page."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), WEB_RULES)
