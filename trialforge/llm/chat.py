"""Chat formatting: conversations as one training text each, with token ids and a loss mask.

A conversation is rendered whole and encoded once. The tokenizer reports the
characters that each token covers, and the turns' places in the text are
known from rendering, so a binary search of the sorted token starts gives the
tokens of each assistant text. Those are the tokens that training is to
predict.

Every turn is `<|role|>role<|text|>text<|end|>`. The marks are special tokens,
so no token crosses a turn's border. Texts and roles that hold something like
a mark get a backslash inside it, which reading takes out again.
"""

from __future__ import annotations

import os
import re
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from trialforge.llm.text_columns import arrow_column

TOKENIZER_FILE = "byte_bpe_50k.json"
ROLE, TEXT, END = MARKS = ("<|role|>", "<|text|>", "<|end|>")
LIKE_MARK, ESCAPED_MARK = re.compile(r"<(\\*)\|"), re.compile(r"<\\(\\*)\|")
TURN = re.compile("|".join(map(re.escape, MARKS)))
LEARNED_ROLE = "assistant"
FORMATTED_TYPE = "struct<formatted:string,token_ids:array<int>,loss_mask:array<boolean>>"
READ_TYPE = "struct<turns:array<struct<role:string,text:string>>,loss_text:string>"


class Rendered(NamedTuple):
    text: str
    learned: list[tuple[int, int]]  # start and end of each text to learn, in code points


def escape(text: str) -> str:
    return LIKE_MARK.sub(r"<\\\1|", text)


def unescape(text: str) -> str:
    return ESCAPED_MARK.sub(r"<\1|", text)


def render(turns: list[dict]) -> Rendered:
    """The formatted text of turns in order, and where its assistant texts stand."""
    parts, learned, at = [], [], 0
    for turn in turns:
        text = escape(turn["text"] or "")
        head = f"{ROLE}{escape(turn['role'] or '')}{TEXT}"
        if turn["role"] == LEARNED_ROLE:
            learned.append((at + len(head), at + len(head) + len(text)))
        parts += [head, text, END]
        at += len(head) + len(text) + len(END)
    return Rendered("".join(parts), learned)


@lru_cache(maxsize=2)
def tokenizer(definition: bytes) -> Tokenizer:
    """The tokenizer with the marks as special tokens; its own special strings are ordinary text inside turns."""
    own = Tokenizer.from_buffer(definition)
    own.add_special_tokens([AddedToken(mark, normalized=False) for mark in MARKS])
    return own


def load_definition(folder: str | None = None, name: str = TOKENIZER_FILE) -> bytes:
    """A tokenizer definition from a folder, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def loss_mask(offsets: np.ndarray, learned: list[tuple[int, int]]) -> np.ndarray:
    """Which tokens cover characters of the learned spans; both lists are in text order."""
    mask = np.zeros(len(offsets), bool)
    spans = np.array(learned, np.int64).reshape(-1, 2)
    first = np.searchsorted(offsets[:, 1], spans[:, 0], "right")
    last = np.searchsorted(offsets[:, 0], spans[:, 1], "left")
    for start, end in zip(first, last, strict=True):
        mask[start:end] = True
    return mask


def format_turns(turns: Column, definition: bytes) -> Column:
    """Format an array of (role, text) turns: the text, its token ids, and which of them to learn."""

    def prepare():
        encode = tokenizer(definition).encode

        def formatted(turns: list[dict]) -> dict:
            text, learned = render(turns)
            encoded = encode(text, add_special_tokens=False)
            offsets = np.array(encoded.offsets, np.int64).reshape(-1, 2)
            return {"formatted": text, "token_ids": encoded.ids, "loss_mask": loss_mask(offsets, learned).tolist()}

        kind = pa.struct({"formatted": pa.string(), "token_ids": pa.list_(pa.int32()), "loss_mask": pa.list_(pa.bool_())})
        return lambda rows: pa.array([formatted(row.as_py() or []) for row in rows], kind)

    return arrow_column(turns, prepare, FORMATTED_TYPE)


def read_formatted(formatted: Column, definition: bytes) -> Column:
    """Read turns back from the formatted text, and the text to learn from the tokens under the loss mask."""

    def prepare():
        decode = tokenizer(definition).decode

        def read(row: dict) -> dict:
            parts = TURN.split(row["formatted"])[1:]  # role, text and nothing, turn by turn
            turns = [{"role": unescape(r), "text": unescape(t)} for r, t in zip(parts[::3], parts[1::3], strict=False)]
            edges = np.flatnonzero(np.diff([False, *row["loss_mask"], False])).reshape(-1, 2)
            learned = [unescape(decode(row["token_ids"][a:b], skip_special_tokens=False)) for a, b in edges]
            return {"turns": turns, "loss_text": "".join(learned)}

        kind = pa.struct({"turns": pa.list_(pa.struct({"role": pa.string(), "text": pa.string()})), "loss_text": pa.string()})
        return lambda rows: pa.array([read(row.as_py()) for row in rows], kind)

    return arrow_column(formatted, prepare, READ_TYPE)


def format_conversations(turns: DataFrame, definition: bytes) -> DataFrame:
    """One row per conv_id from rows of (conv_id, turn, role, text): formatted, token_ids and loss_mask.

    Turns go by number, those without one first; equal numbers by role and
    text, and repeated rows stay repeated. A null role or text counts as
    empty. A conversation becomes one row, so it has to fit into memory.
    """
    ordered = F.sort_array(F.collect_list(F.struct("turn", "role", "text")))
    return turns.groupBy("conv_id").agg(ordered.alias("turns")).select(
        "conv_id", format_turns(F.transform("turns", lambda t: F.struct(t.role.alias("role"), t.text.alias("text"))),
                                definition).alias("chat")
    ).select("conv_id", "chat.*")


def conversation_digests(turns: DataFrame) -> DataFrame:
    """Format conversations, read the output back, and describe each one by what was read."""
    definition = load_definition()
    formatted = format_conversations(turns, definition)
    read = formatted.select(
        "conv_id", "formatted", read_formatted(F.struct("formatted", "token_ids", "loss_mask"), definition).alias("read")
    )
    lines = F.transform("read.turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n")))
    return read.select(
        "conv_id",
        F.size("read.turns").cast("long").alias("n_turns"),
        F.sha2(F.array_join(lines, ""), 256).alias("turns_sha256"),
        F.length("read.loss_text").cast("long").alias("loss_chars"),
        F.sha2("read.loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"),
    )
