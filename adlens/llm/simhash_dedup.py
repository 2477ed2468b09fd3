"""SimHash near-duplicate detection with Golay-code fuzzy hashing.

Every text gets a 64-bit fingerprint: the bitwise majority over the XXH64
hashes of its word shingles.  Texts whose fingerprints differ in at most two
bits are linked, and components of links are groups of near copies.

Finding the links without comparing all pairs:

1. A fingerprint is cut into three segments of at most 24 bits.  Two errors
   leave at least one segment untouched and the segment after it with at most
   one error.  So one key is made of an exact segment and a *fuzzy* value of
   the next one.
2. The fuzzy value comes from the extended binary Golay code: a 24-bit word
   has either one nearest codeword or six equally near ones, and any two words
   that differ in one bit share a nearest codeword.  A segment therefore gives
   one or six codeword indices, about ten keys per fingerprint in all.
3. Fingerprints that share a key with another are verified by their
   neighbourhoods: two fingerprints are within two bits of each other exactly
   when some 64-bit value lies within one bit of both.  Each such value has at
   most 65 fingerprints around it, so a group of thousands of near copies
   yields links in proportion to its size, not to its square.

Equal fingerprints are merged before any of this, so exact copies cost one row.
"""

from __future__ import annotations

from functools import lru_cache
from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from adlens.operators.graph import connected_components
from adlens.workspace import cut_lineage

SHINGLE_SEED = 42

# (lowest bit, width) of the three segments of a fingerprint.
SEGMENTS = ((0, 22), (22, 21), (43, 21))

# Generator polynomial of the binary Golay code: x^11+x^10+x^6+x^5+x^4+x^2+1.
GOLAY_GENERATOR = 0b110001110101


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """The unsigned 64-bit fingerprint of one text; zero for a text without words."""
    words = (text or "").encode().lower().split()  # of bytes: A-Z and ASCII white space only
    if not words:
        return 0
    if len(words) < shingle_words:
        shingles = [b" ".join(words)]
    else:
        shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)), strict=False))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SHINGLE_SEED)), dtype="<u8")
    votes = np.zeros(64, dtype=np.int64)
    for part in np.array_split(hashes, len(hashes) // 65536 + 1):
        votes += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(votes * 2 > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """The fingerprint of ``text`` as a signed long holding the same 64 bits."""

    @F.arrow_udf(LongType())
    def fingerprints(texts: pa.Array) -> pa.Array:
        values = (text_fingerprint(t.as_py(), shingle_words) for t in texts)
        return pa.array(np.fromiter(values, dtype=np.uint64, count=len(texts)).view(np.int64))

    return fingerprints(text)


@lru_cache(maxsize=1)
def golay_tables() -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``syndromes[byte position, byte]``, and per syndrome the error patterns
    that lead to the nearest codewords (padded to six) with their number.

    Bits 0-22 of a word belong to the cyclic code, bit 23 is overall parity."""
    column = []
    for bit in range(23):
        rest = 1 << bit
        for shift in range(22, 10, -1):
            if rest >> shift & 1:
                rest ^= GOLAY_GENERATOR << (shift - 11)
        column.append(rest << 1 | 1)
    column.append(1)
    syndromes = np.zeros((3, 256), dtype=np.int64)
    for position in range(3):
        for byte in range(256):
            for bit in range(8):
                if byte >> bit & 1:
                    syndromes[position, byte] ^= column[8 * position + bit]
    nearest: dict[int, list[int]] = {}
    for weight in range(5):
        found: dict[int, list[int]] = {}
        for bits in combinations(range(24), weight):
            syndrome = 0
            for bit in bits:
                syndrome ^= column[bit]
            if syndrome not in nearest:
                found.setdefault(syndrome, []).append(sum(1 << bit for bit in bits))
        nearest |= found
    errors = np.zeros((4096, 6), dtype=np.int64)
    count = np.zeros(4096, dtype=np.int64)
    for syndrome, patterns in nearest.items():
        errors[syndrome, : len(patterns)] = patterns
        count[syndrome] = len(patterns)
    return syndromes, errors, count


def nearest_codewords(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """12-bit indices of the Golay codewords nearest to each 24-bit word, as
    an array of six columns, and how many of them count."""
    syndromes, errors, count = golay_tables()
    s = syndromes[0, words & 255] ^ syndromes[1, words >> 8 & 255] ^ syndromes[2, words >> 16]
    return ((words[:, None] ^ errors[s]) & 0x7FFFFF) >> 11, count[s]


def fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Join keys of each fingerprint (18 columns) and which of them count."""
    bits = fingerprints.view(np.uint64)
    parts = [((bits >> np.uint64(low)) & np.uint64((1 << width) - 1)).astype(np.int64) for low, width in SEGMENTS]
    keys, used = [], []
    for i, exact in enumerate(parts):
        index, count = nearest_codewords(parts[(i + 1) % 3])
        keys.append(i << 40 | exact[:, None] << 12 | index)
        used.append(np.arange(6) < count[:, None])
    return np.concatenate(keys, axis=1), np.concatenate(used, axis=1)


@F.arrow_udf(ArrayType(LongType()))
def fuzzy_key_lists(fingerprints: pa.Array) -> pa.Array:
    keys, used = fuzzy_keys(fingerprints.to_numpy(zero_copy_only=False).astype(np.int64))
    ends = np.concatenate([[0], used.sum(axis=1).cumsum()]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(keys[used]))


def _linked(prints: DataFrame, max_bits: int) -> DataFrame:
    """``(src, dst)`` links that join all fingerprints within ``max_bits``;
    ``prints`` is a stored table of distinct ``fp`` with a node ``rep`` each."""
    keyed = prints.select("fp", "rep", F.explode(fuzzy_key_lists("fp")).alias("key"))
    keyed = cut_lineage(keyed, "simhash-keys")
    shared = keyed.groupBy("key").agg(F.count(F.lit(1)).alias("n")).filter("n > 1").select("key")
    near = keyed.join(cut_lineage(shared, "simhash-shared"), "key").select("fp", "rep").distinct()
    flips = F.array(F.lit(0).cast("long"), *(F.lit(1 << b if b < 63 else -(1 << 63)).cast("long") for b in range(64)))
    around = near.select("fp", "rep", F.explode(flips).alias("flip")).select(
        F.col("fp").bitwiseXOR(F.col("flip")).alias("centre"), "rep", (F.col("flip") == 0).alias("own")
    )
    # At most 65 fingerprints lie within one bit of a centre.
    balls = around.groupBy("centre").agg(
        F.collect_list("rep").alias("reps"), F.min("rep").alias("src"), F.max_by("rep", "own").alias("middle"), F.max("own").alias("owned")
    )
    balls = balls.filter(F.size("reps") > 1)
    if max_bits == 1:  # only links through the centre itself
        balls = balls.filter("owned").withColumn("src", F.col("middle"))
    return balls.select("src", F.explode("reps").alias("dst")).filter("src <> dst").distinct()


def simhash_components(
    docs: DataFrame, shingle_words: int = 3, max_bits: int = 2, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Group ``docs`` by fingerprints that differ in at most ``max_bits`` bits (1 or 2).

    Returns one row per input row: ``id_col``, ``fingerprint`` (16 lower-case
    hex digits) and ``component_id``, the smallest id reachable over links.
    A null or empty text has fingerprint zero and links like any other.  Rows
    that repeat an id are kept and share its group; a row without an id gets
    its group's component, which is null only when no member has an id."""
    if max_bits not in (1, 2):
        raise ValueError("max_bits must be 1 or 2: three segments cannot promise a shared key beyond two errors")
    rows = cut_lineage(
        docs.select(F.col(id_col).alias("id"), fingerprint(F.col(text_col), shingle_words).alias("fp")), "simhash"
    )
    prints = cut_lineage(rows.groupBy("fp").agg(F.min("id").alias("rep")), "simhash-distinct")
    links = _linked(prints.filter("rep is not null"), max_bits)
    components = connected_components(links).select(F.col("id").alias("rep"), "component")
    labels = prints.join(components, "rep", "left").select("fp", F.coalesce("component", "rep").alias("component_id"))
    return rows.join(cut_lineage(labels, "simhash-labels"), "fp", "left").select(
        F.col("id").alias(id_col), F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id"
    )


def near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups of the ``documents`` table."""
    return simhash_components(spark.read.parquet(f"{sf_dir}/documents.parquet"))
