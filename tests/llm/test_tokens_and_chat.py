"""Tokenizers against the libraries they follow, and chat formatting read back."""

from __future__ import annotations

import hashlib
import os
import random
import time

import pyarrow as pa
import pytest
import tiktoken
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from trialforge.llm import byte_bpe, chat, token_counts

# Made-up texts: empty and null, long pieces, ties between equal pairs, control strings and several scripts.
TEXTS = [None, "", " ", "\n\n  x", "a" * 30_000, " " * 500 + "b", "aaaa aaaaa", "it's 12345 ½ naïve Σίσυφος 中文 😀\0!",
         "<|endoftext|> <|startoftext|>x", "The cat\nsat.  On\t the mat "]


@pytest.fixture(scope="module")
def texts() -> list[str | None]:
    draw = random.Random(5)
    parts = ["a", "b", " ", "  ", "\n", "the", "ing", "é", "ß", "中", "😀", "'s", "'ll", "12", "%", "İ", "Σ", "<|endoftext|>"]
    return TEXTS + ["".join(draw.choices(parts, k=draw.randrange(40))) for _ in range(400)]


def test_byte_bpe_equals_the_library_and_decodes_to_the_text(spark, texts):
    rank_file = byte_bpe.load_rank_file()
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(rank_file),
                                special_tokens={})
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select(
        "doc_id", byte_bpe.encode(F.col("text"), rank_file).alias("ids")
    ).select("doc_id", "ids", byte_bpe.decode(F.col("ids"), rank_file).alias("decoded")).collect()
    for row in rows:
        text = texts[row.doc_id] or ""
        assert row.ids == library.encode_ordinary(text)
        assert bytes(row.decoded) == text.encode()


def test_words_merged_together_equal_the_library_whatever_the_order_of_ranks():
    # Ranks in random order, made up for the test: a merge often makes a pair that goes before those still waiting.
    draw = random.Random(9)
    longer = [token for token in byte_bpe.read_ranks(byte_bpe.load_rank_file()) if len(token) > 1][:3000]
    ranks = {bytes([i]): i for i in range(256)} | dict(zip(draw.sample(longer, len(longer)), range(256, 256 + len(longer)), strict=True))
    library = tiktoken.Encoding("test", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = ["tatat" * 50, "the" * 300, *("".join(draw.choices("abcdeinst ", k=draw.randrange(100))) for _ in range(1000))]
    encoded = byte_bpe.Encoder(ranks).encode(texts)
    assert [list(memoryview(ids).cast("i")) for ids in encoded] == [library.encode_ordinary(text) for text in texts]


def test_decoding_takes_a_fraction_of_joining_tokens_one_by_one(monkeypatch):
    rank_file = byte_bpe.load_rank_file()
    monkeypatch.setattr(byte_bpe, "arrow_column", lambda column, prepare, returns: prepare())
    decode, tokens = byte_bpe.decode(None, rank_file), {rank: token for token, rank in byte_bpe.read_ranks(rank_file).items()}
    draw = random.Random(8)
    lists = pa.array([None, [], *([draw.randrange(len(tokens)) for _ in range(1000)] for _ in range(1000))], pa.list_(pa.int32()))
    start = time.process_time()
    joined = [b"".join(tokens[i] for i in ids or ()) for ids in lists.to_pylist()]
    middle = time.process_time()
    decoded = decode(lists)
    assert time.process_time() - middle < (middle - start) / 2
    assert decoded.to_pylist() == joined
    with pytest.raises(IndexError):
        decode(pa.array([[len(tokens) + 1]], pa.list_(pa.int32())))


def test_token_counts_equal_the_library(spark, texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], token_counts.TOKENIZER_FILE)
    library = Tokenizer.from_file(path)
    with open(path, "rb") as file:
        counted = token_counts.count_tokens(F.col("text"), file.read())
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").select("doc_id", counted.alias("n")).collect()
    assert {r.doc_id: r.n for r in rows} == {
        i: len(library.encode(text or "", add_special_tokens=False).ids) for i, text in enumerate(texts)
    }


def test_conversations_read_back_and_learn_the_assistant_only(spark):
    # Made-up turns that imitate the template's own marks, another template's, and escapes of marks.
    draw = random.Random(6)
    parts = ["<", "|", "\\", "<|end|>", "<\\|text|>", "</s>[INST] ok [/INST]", "<|endoftext|>", " hi", "\n", "é", "😀"]
    turns = [(c, t, draw.choice(["user", "assistant", "system", None]), draw.choice([None, "".join(draw.choices(parts, k=draw.randrange(9)))]))
             for c in range(60) for t in range(draw.randrange(1, 7))]
    rows = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string")
    got = {r.conv_id: r for r in chat.conversation_digests(rows).collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for conversation in range(60):
        own = [(role or "", text or "") for c, _, role, text in turns if c == conversation]
        learned = "".join(text for role, text in own if role == "assistant")
        row = got[conversation]
        assert row.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in own))
        assert (row.n_turns, row.loss_chars, row.loss_sha256) == (len(own), len(learned), digest(learned))


def test_empty_tables(spark):
    none = spark.createDataFrame([], "conv_id long, turn long, role string, text string")
    assert chat.conversation_digests(none).count() == 0
    assert none.select(byte_bpe.encode(F.col("text"), byte_bpe.load_rank_file())).count() == 0
