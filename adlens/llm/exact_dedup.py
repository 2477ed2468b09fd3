"""Exact duplicates against a history of text digests, found by minimal perfect hashing.

Texts are equal when their digests are, white space left out.  The distinct
digests seen before form an index, cut into shards by a hash of the digest.
In each shard a minimal perfect hash (BBHash: Limasset et al., "Fast and
scalable minimal perfect hashing for massive key sets", SEA 2017) gives every
digest a slot of its own, which holds the whole digest and the document that
won it.  A new digest is looked up in its slot and compared byte by byte: a
member joins the slot's group, and the others form groups of their own.

Copies are counted before any shuffle of their digests, so a text that a third
of all documents share is one row to the index.  Texts themselves never move.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from adlens.operators.joins import lookup_join
from adlens.workspace import cut_lineage

# Digests per shard of the index, which one task holds at a time.
SHARD_DIGESTS = 50_000

WHITE_SPACE = "\t\n\x0b\x0c\r "

# A group of equal texts: its digest, its best document (characters, id and row) and its size.
GROUP = "digest binary, chars long, doc_id long, row long, copies long"
SHARD = "shard long, levels array<binary>, digests binary, chars array<long>, doc_id array<long>, row array<long>, copies array<long>"
WINNER = ("chars", "doc_id", "row", "copies")


def text_digest(text: Column) -> Column:
    """SHA-256 of a text without white space, as bytes; null counts as empty."""
    bare = reduce(lambda t, space: F.replace(t, F.lit(space), F.lit("")), WHITE_SPACE, F.coalesce(text, F.lit("")))
    return F.unhex(F.sha2(bare, 256))


# ---------------------------------------------------------------- the perfect hash


def _places(words: np.ndarray, level: int, size: int) -> np.ndarray:
    """Where each digest, given as four 64-bit words, falls on a level of ``size`` places."""
    factors = np.random.default_rng(level).integers(0, 1 << 63, 4, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    return (((words * factors).sum(axis=1, dtype=np.uint64) >> np.uint64(20)) % np.uint64(size)).astype(np.int64)


def perfect_hash(words: np.ndarray) -> list[np.ndarray]:
    """Per level, which places are taken.  A digest alone on its place keeps it;
    those that share one move on to the next level."""
    levels, left = [], words
    while len(left):
        size = 2 * len(left)
        at = _places(left, len(levels), size)
        alone = np.bincount(at, minlength=size) == 1
        levels.append(alone)
        left = left[~alone[at]]
    return levels


def slots_of(words: np.ndarray, levels: list[np.ndarray]) -> np.ndarray:
    """The slot of each digest: how many places are taken before its own.  A
    digest that the hash was not made for gets any slot, or -1."""
    slots = np.full(len(words), -1)
    taken = 0
    for number, alone in enumerate(levels):
        open_ = np.flatnonzero(slots < 0)
        at = _places(words[open_], number, len(alone))
        hit = alone[at]
        slots[open_[hit]] = taken + (np.cumsum(alone) - 1)[at[hit]]
        taken += int(alone.sum())
    return slots


def _words(digests: pa.ChunkedArray | pa.Array) -> np.ndarray:
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


# ---------------------------------------------------------------- index and lookup


def _build_shard(key: tuple[pa.Scalar, ...], groups: pa.Table) -> pa.Table:
    words = _words(groups["digest"])
    levels = perfect_hash(words)
    order = np.argsort(slots_of(words, levels))
    packed = [len(a).to_bytes(4, "little") + np.packbits(a).tobytes() for a in levels]
    slots = groups.take(pa.array(order))
    columns = [pa.array([key[0].as_py()]), pa.array([packed], pa.list_(pa.binary())), pa.array([words[order].tobytes()])]
    columns += [pa.array([slots[name].to_pylist()], pa.list_(pa.int64())) for name in WINNER]
    return pa.table(columns, names=["shard", "levels", "digests", *WINNER])


def _unpacked(level: bytes) -> np.ndarray:
    size = int.from_bytes(level[:4], "little")
    return np.unpackbits(np.frombuffer(level, np.uint8, offset=4), count=size).astype(bool)


def _wins(new: pa.Table, old: pa.Table) -> np.ndarray:
    """Where the new group's document goes before the old one's: more characters, then the smaller id, then the smaller row."""
    last = np.iinfo(np.int64).max  # a row without an id comes after those with one
    keys = [(-t["chars"].to_numpy(), pc.fill_null(t["doc_id"], last).to_numpy(), t["row"].to_numpy()) for t in (new, old)]
    wins, tied = np.zeros(len(new), bool), np.ones(len(new), bool)
    for a, b in zip(*keys, strict=True):
        wins |= tied & (a < b)
        tied &= a == b
    return wins


def _merge_shard(new: pa.Table, shard: pa.Table) -> pa.Table:
    """All groups of a shard after adding the new ones."""
    new = new.select(["digest", *WINNER])
    if not shard.num_rows:
        return new
    digests = shard["digests"][0].as_py()
    held = pa.table([pa.array([digests[i : i + 32] for i in range(0, len(digests), 32)], pa.binary())], names=["digest"])
    for name in WINNER:
        held = held.append_column(name, shard[name][0].values)
    if not new.num_rows:
        return held
    asked = _words(new["digest"])
    slots = slots_of(asked, [_unpacked(level) for level in shard["levels"][0].as_py()])
    member = (slots >= 0) & (np.frombuffer(digests, "<u8").reshape(-1, 4)[slots] == asked).all(axis=1)

    added, slots = new.filter(pa.array(member)).combine_chunks(), slots[member]
    better = _wins(added, held.take(pa.array(slots)))
    copies = held["copies"].to_numpy().copy()
    copies[slots] += added["copies"].to_numpy()
    source = np.arange(len(held))  # per slot, the row of held and added that holds its winner
    source[slots[better]] = len(held) + np.flatnonzero(better)
    winners = pa.concat_tables([held, added]).take(pa.array(source))
    merged = winners.set_column(winners.column_names.index("copies"), "copies", pa.array(copies))
    return pa.concat_tables([merged, new.filter(pa.array(~member))])


def text_groups(digests: DataFrame) -> DataFrame:
    """Equal texts merged, as ``GROUP``; ``digests`` has its first four columns."""
    order = F.struct("chars", F.bitwise_not("doc_id").alias("id"), F.bitwise_not("row").alias("row"))
    best = digests.groupBy("digest").agg(F.max(order).alias("best"), F.count(F.lit(1)).alias("copies"))
    return best.select(
        "digest", "best.chars", F.bitwise_not("best.id").alias("doc_id"), F.bitwise_not("best.row").alias("row"), "copies"
    )


def _sharded(groups: DataFrame, shards: int) -> DataFrame:
    return groups.withColumn("shard", F.pmod(F.xxhash64("digest"), F.lit(shards)))


def merge_groups(history: DataFrame, new: DataFrame) -> DataFrame:
    """The groups of ``history`` with those of ``new`` added to them (all as
    ``GROUP``, one row per digest each)."""
    shards = max(history.count(), new.count()) // SHARD_DIGESTS + 1
    index = cut_lineage(_sharded(history, shards).groupBy("shard").applyInArrow(_build_shard, SHARD), "digest-index")
    return _sharded(new, shards).groupBy("shard").cogroup(index.groupBy("shard")).applyInArrow(_merge_shard, GROUP)


def exact_duplicates(docs: DataFrame, earlier: Column | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``id_col``, ``keep_id``, ``group_size``,
    ``kept`` and ``digest``.

    Of equal texts, the one with the most characters stays, then the smallest
    id.  Null texts count as empty and are equal to texts of white space alone.
    Exactly one row of a group stays, also where rows repeat an id or have
    none.  ``earlier`` marks the documents that form the history, against which
    the others are looked up; it does not change the result.  Ids must be
    integers."""
    text, earlier = F.coalesce(F.col(text_col), F.lit("")), F.coalesce(F.lit(False) if earlier is None else earlier, F.lit(False))
    digests = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), text_digest(text).alias("digest"), F.char_length(text).cast("long").alias("chars"),
        F.monotonically_increasing_id().alias("row"), earlier.alias("earlier"),
    )
    digests = cut_lineage(digests, "digests")
    history, new = (cut_lineage(text_groups(digests.filter(part)), "text-groups") for part in ("earlier", "not earlier"))
    # A text without a copy needs no lookup of its group.
    groups = cut_lineage(merge_groups(history, new).filter("copies > 1"), "text-groups")
    winners = groups.select("digest", F.col("doc_id").alias("keep_id"), F.col("row").alias("kept_row"), "copies")
    row = F.coalesce("kept_row", "row")
    return lookup_join(digests, winners, "digest").select(
        F.col("doc_id").alias(id_col),
        F.when(F.col("copies").isNull(), F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("copies", F.lit(1)).cast("long").alias("group_size"),
        (row == F.col("row")).alias("kept"),
        "digest",
    )


def duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Exact duplicates among all documents, taken as two deliveries: half of
    the ids are the history, and the others are looked up in it."""
    found = exact_duplicates(spark.read.parquet(f"{sf_dir}/documents.parquet"), F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0)
    return found.select("doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
