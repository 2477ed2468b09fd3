"""Chat formatting checked by a grammar round trip.

A turn is written as ``<|im_start|>role``, a line break, its text and
``<|im_end|>`` with a line break.  A text may itself hold such control
strings.  So every rendered turn is parsed again with the template's own
grammar, and where the parser does not recover exactly the role and text that
went in, the conflicting part is escaped and tried anew.  Texts that read
back unharmed stay as they are.

The escape puts one backslash into anything that looks like ``<|`` with any
number of backslashes in between; the parser takes one out.

Turns are rendered row by row.  A rendered turn ends before the next begins,
so the formatted conversation is its turns' concatenation, and reading it
back needs one turn in memory at a time however long the conversation is.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

START, END = "<|im_start|>", "<|im_end|>\n"

_TURN = re.compile(re.escape(START) + r"([^\n]*)\n([^<]*+(?:<(?!\|)[^<]*+)*+)" + re.escape(END))

# Whose texts a model learns to write.
LEARNT_ROLE = "assistant"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def escape_role(role: str) -> str:
    """A role also keeps its line on one line: ``%`` and line breaks are written as hex."""
    return escape(role.replace("%", "%25").replace("\n", "%0A"))


def unescape_role(role: str) -> str:
    return unescape(role).replace("%0A", "\n").replace("%25", "%")


def parse_turns(formatted: str) -> list[tuple[str, str]]:
    """Recover ``(role, text)`` of every turn; ValueError if the grammar does not fit."""
    turns, at = [], 0
    while at < len(formatted):
        turn = _TURN.match(formatted, at)
        if turn is None:
            raise ValueError(f"no turn at character {at}")
        turns.append((unescape_role(turn[1]), unescape(turn[2])))
        at = turn.end()
    return turns


def render_turn(role: str, text: str) -> str:
    """One turn in the template, escaped as far as it takes to read back as it was."""
    for as_role, as_text in ((role, text), (role, escape(text)), (escape_role(role), escape(text))):
        rendered = f"{START}{as_role}\n{as_text}{END}"
        try:
            if parse_turns(rendered) == [(role, text)]:
                return rendered
        except ValueError:
            pass
    raise AssertionError("an escaped turn always reads back")


def formatted_turn(role: Column, text: Column) -> Column:
    """The rendered turn; a null role or text counts as empty."""

    @F.arrow_udf(StringType())
    def render(roles: pa.Array, texts: pa.Array) -> pa.Array:
        pairs = zip(roles.to_pylist(), texts.to_pylist(), strict=True)
        return pa.array([render_turn(r or "", t or "") for r, t in pairs], pa.string())

    return render(role, text)


def format_turns(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``turn`` and ``formatted`` for every row of
    ``conversations``, repeated rows included.  Joined in the order of
    ``turn`` and then ``formatted``, a conversation's rows are its text."""
    return conversations.select("conv_id", "turn", formatted_turn(F.col("role"), F.col("text")).alias("formatted"))


def _digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Read sorted, formatted turns back and digest each conversation as it passes."""
    names = ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"]
    kinds = [pa.int64(), pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64()]
    done: list[tuple] = []
    current, begun = None, False
    turns = loss = hashlib.sha256()
    counts = [0, 0, 0]  # turns, characters to learn, characters in all

    def close() -> None:
        if begun:
            done.append((current, counts[0], turns.hexdigest(), counts[1], loss.hexdigest(), counts[2]))

    def flush() -> pa.RecordBatch:
        columns = zip(*done, strict=True) if done else [[]] * len(names)
        batch = pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=names)
        done.clear()
        return batch

    for batch in batches:
        for conv, formatted in zip(batch["conv_id"].to_pylist(), batch["formatted"].to_pylist(), strict=True):
            if not begun or conv != current:
                close()
                current, begun, counts = conv, True, [0, 0, 0]
                turns, loss = hashlib.sha256(), hashlib.sha256()
            counts[2] += len(formatted)
            for role, text in parse_turns(formatted):
                counts[0] += 1
                turns.update(f"{role}\n{text}\n".encode())
                if role == LEARNT_ROLE:
                    counts[1] += len(text)
                    loss.update(text.encode())
        yield flush()
    close()
    yield flush()


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """What formatted turns say when read back, one row per conversation:
    number of turns, SHA-256 over role and text lines, length and SHA-256 of
    all text a model learns to write, and the formatted length.  Rows without
    a conversation id form one conversation.  A conversation streams through
    one task in order, never held whole."""
    ordered = formatted.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "formatted")
    return ordered.select("conv_id", "formatted").mapInArrow(
        _digest, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long"
    )
