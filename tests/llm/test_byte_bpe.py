"""Token ids against the tiktoken library, and exact round trips."""

import base64
import random
import tracemalloc

import pyarrow as pa
import tiktoken

from adlens.llm import byte_bpe
from adlens.llm.byte_bpe import SPLIT_PATTERN, Decoder, Encoder, decode_ids, ranks_path, tokenize


def _reference():
    with open(ranks_path(), "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def _ids(packed):
    return [int.from_bytes(packed[i : i + 4], "little") for i in range(0, len(packed), 4)]


def test_ids_equal_tiktoken():
    rng = random.Random(4)
    texts = ["", " ", "a", "aaaaaaaaaaaaa", "it's  we'll\n\n x y　 z", "\x1c\x1d \x85 .", "<|endoftext|>", "12 345½٣", "é🙂👩‍👩‍👧"]
    texts += ["".join(rng.choices("abehinorst", k=rng.randrange(1, 400))) for _ in range(300)]
    texts += ["".join(rng.choices(" .,'\n\tabcäéß中文数0123!?", k=60)) for _ in range(300)]
    texts += ["the" * 20_000, "=" * 50_000]
    own, back, other = Encoder(ranks_path()), Decoder(ranks_path()), _reference()
    for text, packed in zip(texts, own.encode(texts), strict=True):
        assert _ids(packed) == other.encode_ordinary(text), text[:80]
        assert back.decode(packed) == text.encode()


def test_groups_do_not_change_ids(monkeypatch):
    rng = random.Random(9)
    texts = [" ".join("".join(rng.choices("aehinorstAé=", k=rng.randrange(1, 90))) for _ in range(40)) for _ in range(60)]
    together = Encoder(ranks_path()).encode(texts)
    monkeypatch.setattr(byte_bpe, "GROUP_CHARS", 1)
    monkeypatch.setattr(byte_bpe, "CACHE_PIECES", 10)
    assert Encoder(ranks_path()).encode(texts) == together
    assert [_ids(t) for t in together] == [_reference().encode_ordinary(t) for t in texts]


def test_tables_keep_every_row(spark):
    rows = [(1, "hello world", b"x"), (1, "hello world", b"x"), (None, None, None), (2, "", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids binary")
    got = tokenize(docs).withColumn("back", decode_ids("ids")).collect()
    assert sorted((r["doc_id"] or 0, r["n_tokens"], bytes(r["back"])) for r in got) == [
        (0, 0, b""), (1, 2, b"hello world"), (1, 2, b"hello world"), (2, 0, b"")
    ]
    assert tokenize(docs.limit(0)).count() == 0


def test_a_very_long_pre_token_takes_little_memory():
    rng = random.Random(2)
    piece = "".join(rng.choices("abcdefghij", k=300_000)).encode()
    ranks = Encoder(ranks_path()).ranks
    tracemalloc.start()
    ids = byte_bpe.merge_piece(piece, ranks)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert list(ids) == _reference().encode_ordinary(piece.decode())
    assert peak < 25 * len(piece)


def test_a_batch_of_ids_is_held_once():
    values, size = (bytes([i]) * 1_000_000 for i in range(40)), 40_000_000
    before = pa.total_allocated_bytes()
    tracemalloc.start()
    ids = byte_bpe.binary_array(values)
    peak = tracemalloc.get_traced_memory()[1] + pa.total_allocated_bytes() - before
    tracemalloc.stop()
    assert len(ids) == 40 and ids[39].as_py() == bytes([39]) * 1_000_000
    assert peak < 1.3 * size


def test_ids_come_before_all_texts_are_read(monkeypatch):
    monkeypatch.setattr(byte_bpe, "GROUP_CHARS", 10)
    texts = iter(["hello world"] * 5)
    assert len(next(Encoder(ranks_path()).stream(texts))) == 8
    assert len(list(texts)) == 4
