"""Byte-level BPE encoding and decoding with a hierarchical-bitmap rank queue.

A text is cut into pre-tokens, and each is merged on its own: always the
adjacent pair with the lowest rank, the leftmost first.  The queue of waiting
pairs holds a bucket of positions per rank, and a two-level bitmap marks the
ranks that have one, so the next rank is found by two find-first-set steps.
Tokens form a linked list; an entry whose pair has changed since is stale and
skipped.  A pre-token of a million characters thus needs about as many queue
steps as it has characters.  Short pre-tokens share one queue, whose steps then
each merge a pair in many of them.

Token ids travel as packed little-endian unsigned 32-bit integers, the layout
of token shards on disk.
"""

from __future__ import annotations

import base64
import os
from array import array
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import lru_cache
from heapq import heappop, heappush
from struct import pack

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType

# How this family of vocabularies cuts a text into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

RANKS_FILE = "byte_bpe_50k.tiktoken"

# Pre-tokens up to this size are merged many at a time, and remembered.
SHORT_BYTES = 64

# A worker forgets the pre-tokens it has seen once they are more than this.
CACHE_PIECES = 200_000

# Characters of text whose pre-tokens are merged together.
GROUP_CHARS = 1_000_000


class RankQueue:
    """Positions waiting by rank, taken lowest rank first, then leftmost.

    Positions mostly come in ascending order, and wait in an array of four bytes
    each; the few that don't go to a heap beside it."""

    def __init__(self) -> None:
        self.groups = 0  # bit g: some rank in 256*g .. 256*g+255 waits
        self.bits: dict[int, int] = defaultdict(int)  # per group, bit r: rank 256*g+r waits
        self.rows: dict[int, array] = {}
        self.taken: dict[int, int] = {}  # how many of a row are gone
        self.late: dict[int, list[int]] = {}

    def push(self, rank: int, start: int) -> None:
        row = self.rows.get(rank)
        if row is None:
            self.rows[rank] = array("i", (start,))
            self.taken[rank] = 0
            self.groups |= 1 << (rank >> 8)
            self.bits[rank >> 8] |= 1 << (rank & 255)
        elif start >= row[-1]:
            row.append(start)
        else:
            heappush(self.late.setdefault(rank, []), start)

    def pop(self) -> tuple[int, int]:
        group = (self.groups & -self.groups).bit_length() - 1
        word = self.bits[group]
        rank = group << 8 | (word & -word).bit_length() - 1
        row, at, late = self.rows[rank], self.taken[rank], self.late.get(rank)
        if late and (at == len(row) or late[0] < row[at]):
            start = heappop(late)
        else:
            start = row[at]
            self.taken[rank] = at = at + 1
        if at == len(row) and not late:
            del self.rows[rank]
            self.bits[group] = word = word & (word - 1)
            if not word:
                self.groups &= self.groups - 1
        return rank, start


def merge_piece(piece: bytes, ranks: dict[bytes, int]) -> array:
    """Token ids of one pre-token of any length, which takes about 20 bytes of memory per byte."""
    rank_of = ranks.get
    size = len(piece)
    after = array("i", range(1, size + 2))  # start of the next token, by start
    before = array("i", range(-1, size))
    waiting = array("i", bytes(4 * (size + 2)))  # current rank of the pair that starts here, plus one; 0 for none
    queue = RankQueue()
    for start in range(size - 1):
        rank = rank_of(piece[start : start + 2])
        if rank is not None:
            waiting[start] = rank + 1
            queue.push(rank, start)

    while queue.groups:
        rank, start = queue.pop()
        if waiting[start] != rank + 1:
            continue  # stale: the pair has changed since
        gone = after[start]
        end = after[start] = after[gone]
        before[end] = start
        waiting[gone] = 0
        # The merged token forms new pairs with its neighbours.
        left = before[start]
        for first, last in ((start, after[end] if end < size else 0), (left, end if left >= 0 else 0)):
            if first < 0:
                continue
            new = rank_of(piece[first:last]) if last else None
            if new is None:
                waiting[first] = 0
            else:
                waiting[first] = new + 1
                queue.push(new, first)
    ids, start = array("I"), 0
    while start < size:
        ids.append(ranks[piece[start : after[start]]])
        start = after[start]
    return ids


class ShortPieces:
    """Merges many short pre-tokens with one rank queue.

    They lie end to end in one linked list, and no pair spans two of them.  A
    bucket is taken whole: in every pre-token that waits there, the leftmost
    pair is merged, and the others wait on, as the merge may have made a pair
    of lower rank.  So each pre-token sees the merges it would see alone."""

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.single = np.array([ranks[bytes([b])] for b in range(256)], dtype=np.int32)
        pairs, merged = array("q", [1 << 62]), array("q", [-1])  # the first equals no pair, so that a search always ends on an entry
        for token, rank in ranks.items():
            for cut in range(1, len(token)):
                left, right = ranks.get(token[:cut]), ranks.get(token[cut:])
                if left is not None and right is not None:
                    pairs.append(left << 32 | right)
                    merged.append(rank)
        order = np.argsort(pairs)
        self.pairs, self.merged = np.array(pairs)[order], np.array(merged, dtype=np.int32)[order]

    def rank_of(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Rank of each pair of tokens, -1 for those that never merge."""
        pair = left.astype(np.int64) << 32 | right
        at = np.searchsorted(self.pairs, pair)
        return np.where(self.pairs[at] == pair, self.merged[at], -1)

    def merge(self, pieces: list[bytes]) -> list[bytes]:
        """Packed token ids of each pre-token."""
        sizes = np.array([len(p) for p in pieces], dtype=np.int64)
        size = int(sizes.sum())
        token = np.append(self.single[np.frombuffer(b"".join(pieces), np.uint8)], np.int32(0))  # by start; -1 once merged away
        piece = np.append(np.repeat(np.arange(len(pieces), dtype=np.int32), sizes), np.int32(-1))  # the end belongs to none
        after, before = np.arange(1, size + 2, dtype=np.int32), np.arange(-1, size, dtype=np.int32)
        waiting = np.full(size + 1, -1, dtype=np.int32)  # current rank of the pair that starts here

        buckets: dict[int, list[np.ndarray]] = {}  # starts by rank
        groups = 0  # bit g: some rank in 256*g .. 256*g+255 waits
        bits = defaultdict(int)  # per group, bit r: rank 256*g+r waits
        left, right = after[:-1] - 1, after[:-1]
        while True:
            # Queue the new pairs.
            new = np.where(piece[left] == piece[right], self.rank_of(token[left], token[right]), -1)
            waiting[left] = new
            order = np.argsort(new, kind="stable")
            left, new = left[order], new[order]
            edges = [*np.flatnonzero(np.diff(new, prepend=-1)).tolist(), len(new)]
            for start, end, rank in zip(edges, edges[1:], new[edges[:-1]].tolist(), strict=False):
                if rank in buckets:
                    buckets[rank].append(left[start:end])
                else:
                    buckets[rank] = [left[start:end]]
                    groups |= 1 << (rank >> 8)
                    bits[rank >> 8] |= 1 << (rank & 255)
            if not groups:
                break
            # Take the lowest rank.
            group = (groups & -groups).bit_length() - 1
            word = bits[group]
            rank = group << 8 | (word & -word).bit_length() - 1
            starts = np.sort(np.concatenate(buckets.pop(rank)))
            starts = starts[waiting[starts] == rank]  # the others are stale: their pair has changed since
            owner = piece[starts]
            first = np.append(True, owner[1:] != owner[:-1])[: len(starts)]
            if first.all():
                bits[group] = word & (word - 1)
                if not bits[group]:
                    groups &= groups - 1
            else:
                buckets[rank] = [starts[~first]]
                starts = starts[first]
            gone = after[starts]
            end = after[gone]
            after[starts] = end
            before[end] = starts
            token[starts] = rank
            token[gone] = waiting[gone] = -1
            # The merged token forms new pairs with its neighbours.
            left, right = np.concatenate([starts, before[starts]]), np.concatenate([end, starts])
        kept = token[:-1] >= 0
        ids = token[:-1][kept].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(piece[:-1][kept], minlength=len(pieces)))).tolist()
        return [ids[start:end] for start, end in zip([0, *ends], ends, strict=False)]


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from a file with a base64 token, a space and a rank per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class Encoder:
    """Encodes texts by one ranks file."""

    def __init__(self, path: str) -> None:
        self.ranks = read_ranks(path)
        self.short = ShortPieces(self.ranks)
        self.packed: dict[str, bytes] = {}  # ids of short pre-tokens seen before
        self.split = regex.compile(SPLIT_PATTERN).findall

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Packed ids of each text."""
        return list(self.stream(texts))

    def stream(self, texts: Iterable[str]) -> Iterator[bytes]:
        """Packed ids of each text, one after the other.  Texts are taken in
        groups, so that new pre-tokens are merged many at a time."""
        group, chars = [], 0
        for text in texts:
            group.append(self.split(text))
            chars += len(text)
            if chars >= GROUP_CHARS:
                yield from self._encode_group(group)
                group, chars = [], 0
        yield from self._encode_group(group)

    def _encode_group(self, group: list[list[str]]) -> Iterator[bytes]:
        if len(self.packed) > CACHE_PIECES:
            self.packed.clear()
        packed, short, long = self.packed, {}, []
        for piece in set().union(*group).difference(packed):
            data = piece.encode()
            if data in self.ranks:
                packed[piece] = pack("<I", self.ranks[data])
            elif len(data) <= SHORT_BYTES:
                short[piece] = data
            else:
                packed[piece] = np.array(merge_piece(data, self.ranks), "<u4").tobytes()
                long.append(piece)
        packed.update(zip(short, self.short.merge(list(short.values())), strict=True))
        for pieces in group:
            yield b"".join(map(packed.__getitem__, pieces))
        for piece in long:
            del packed[piece]


class Decoder:
    """Turns packed ids of one ranks file back into bytes."""

    def __init__(self, path: str) -> None:
        self.tokens = {rank: token for token, rank in read_ranks(path).items()}

    def decode(self, packed: bytes) -> bytes:
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def encoder(path: str) -> Encoder:
    """The worker's encoder, kept for its next tasks."""
    return Encoder(path)


@lru_cache(maxsize=2)
def decoder(path: str) -> Decoder:
    """The worker's decoder, kept for its next tasks."""
    return Decoder(path)


def ranks_path(path: str | None = None) -> str:
    """``path``, or the default vocabulary in the folder ``TOKENIZER_DIR`` names."""
    return path or os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE)


def binary_array(values: Iterable[bytes]) -> pa.Array:
    """``values`` as an Arrow array.  Each is copied to its place as it comes, so
    that a batch of long ones is never held twice."""
    data, ends = bytearray(), array("i", (0,))
    for value in values:
        data += value
        ends.append(len(data))
    return pa.Array.from_buffers(pa.binary(), len(ends) - 1, [None, pa.py_buffer(ends), pa.py_buffer(data)])


def encode_text(text: Column, path: str | None = None) -> Column:
    """Packed token ids of each text; a null text counts as empty.  The ranks
    file must be readable at the same path on every worker."""
    path = ranks_path(path)

    @F.arrow_udf(BinaryType())
    def encode(texts: pa.Array) -> pa.Array:
        return binary_array(encoder(path).stream(t.as_py() or "" for t in texts))

    # Marked so that Spark computes the ids once, also where several columns use them.
    return encode.asNondeterministic()(text)


def decode_ids(packed: Column, path: str | None = None) -> Column:
    """The bytes that packed token ids stand for; null ids count as none."""
    path = ranks_path(path)

    @F.arrow_udf(BinaryType())
    def decode(rows: pa.Array) -> pa.Array:
        run = decoder(path).decode
        return binary_array(run(r.as_py() or b"") for r in rows)

    return decode(packed)


def tokenize(docs: DataFrame, path: str | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col``, ``n_tokens`` and ``ids`` (packed) for every row of ``docs``,
    repeated rows and rows without an id included."""
    encoded = docs.select(F.col(id_col), encode_text(F.col(text_col), path).alias("ids"))
    return encoded.select(id_col, (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids")


def document_tokens(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document encoded and decoded again, as digests of both."""
    tokens = tokenize(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return tokens.select(
        "doc_id", "n_tokens", F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decode_ids(F.col("ids")), 256).alias("decoded_sha256")
    )
