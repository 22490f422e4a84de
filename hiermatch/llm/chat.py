"""Chat conversations as training text with a loss mask over the assistant's words.

A conversation is rendered as a whole, encoded once with character offsets, and the sorted spans of its
turns are intersected with the token spans by binary search.

    <|im_start|>role<|im_sep|>text<|im_end|>

The three control strings are single tokens, so no token reaches across the border of a text. Inside
roles and texts they cannot occur: every ``<`` that backslashes and a ``|`` follow gets one more backslash,
which reading takes away again.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"
_TURN = re.compile(re.escape(START) + "(.*?)" + re.escape(SEPARATOR) + "(.*?)" + re.escape(END), re.DOTALL)

FORMATTED = "conv_id bigint, formatted string, ids array<int>, loss_mask array<boolean>, token_starts array<int>, token_ends array<int>"


def escape(text: str) -> str:
    return re.sub(r"<(\\*)\|", r"<\\\1|", text)


def unescape(text: str) -> str:
    return re.sub(r"<\\(\\*)\|", r"<\1|", text)


def render(turns: list[tuple[str, str]]) -> tuple[str, np.ndarray, np.ndarray]:
    """The formatted conversation, and the borders of every turn's text in it."""
    out, starts, ends, size = [], [], [], 0
    for role, text in turns:
        head, body = START + escape(role) + SEPARATOR, escape(text)
        starts.append(size + len(head))
        ends.append(starts[-1] + len(body))
        size = ends[-1] + len(END)
        out += [head, body, END]
    return "".join(out), np.array(starts, np.int64), np.array(ends, np.int64)


def parse(formatted: str) -> list[tuple[str, str]]:
    """Roles and texts of a formatted conversation."""
    return [(unescape(role), unescape(text)) for role, text in _TURN.findall(formatted)]


def chat_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.add_special_tokens([AddedToken(t, special=True, normalized=False) for t in (START, SEPARATOR, END)])
    return tokenizer


def loss_mask(token_starts: np.ndarray, token_ends: np.ndarray, starts: np.ndarray, ends: np.ndarray,
              trained: np.ndarray) -> np.ndarray:
    """True for the tokens that lie in the text of a trained turn; all spans are sorted."""
    turn = np.searchsorted(starts, token_starts, side="right") - 1
    inside = (turn >= 0) & (token_starts < ends[turn]) & (token_ends <= ends[turn])
    return inside & trained[turn]


def masked_text(formatted: str, token_starts, token_ends, mask) -> str:
    """The text under the mask, unescaped; the tokens of one split character count once."""
    pieces, at = [], 0
    run = ""
    for start, end, on in zip(token_starts, token_ends, mask):
        if on:
            run += formatted[max(start, at):end]
            at = max(at, end)
        elif run:
            pieces.append(run)
            run = ""
    return "".join(map(unescape, [*pieces, run]))


def format_chats(conversations: DataFrame, definition: str, trained_role: str = "assistant") -> DataFrame:
    """One row per conversation: the formatted text, its token ids, their character spans and the loss mask.

    ``conversations`` has a row per turn (conv_id, turn, role, text). Null roles and texts count as empty;
    null turns come first and equal turn numbers are ordered by role and text; repeated rows are repeated
    turns. Turns are sorted on disk by Spark, and one conversation at a time is in memory.
    """
    shipped = conversations.sparkSession.sparkContext.broadcast(definition)
    rows = conversations.select(F.col("conv_id").cast("bigint").alias("conv_id"), "turn",
                                F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))
    dealt = rows.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text")

    def turns(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            yield from zip(*(batch.column(c).to_pylist() for c in ("conv_id", "role", "text")))

    def formatted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = chat_tokenizer(shipped.value)
        rows, size = [], 0
        for conv_id, own in groupby(turns(batches), key=lambda row: row[0]):
            own = [(role, text) for _, role, text in own]
            text, starts, ends = render(own)
            coded = tokenizer.encode(text, add_special_tokens=False)
            spans = np.array(coded.offsets, np.int32).reshape(-1, 2)
            mask = loss_mask(spans[:, 0], spans[:, 1], starts, ends, np.array([role == trained_role for role, _ in own]))
            rows.append((conv_id, text, coded.ids, mask, spans[:, 0], spans[:, 1]))
            size += len(text)
            if size > 2_000_000:
                yield _batch(rows)
                rows, size = [], 0
        if rows:
            yield _batch(rows)

    return dealt.select("conv_id", "role", "text").mapInArrow(formatted, FORMATTED)


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    kinds = (pa.int64(), pa.string(), pa.list_(pa.int32()), pa.list_(pa.bool_()), pa.list_(pa.int32()), pa.list_(pa.int32()))
    names = ("conv_id", "formatted", "ids", "loss_mask", "token_starts", "token_ends")
    return pa.record_batch({n: pa.array(c, k) for n, c, k in zip(names, zip(*rows), kinds)})
