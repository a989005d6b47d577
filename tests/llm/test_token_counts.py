"""Token counts against the tokenizer library on whole texts."""

import os

from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from lexitally.llm import token_counts
from lexitally.llm.token_counts import _Lengths, count_tokens, frequent_words, text_words
from tests.conftest import tables

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
WHOLE = Tokenizer.from_file(FILE)


def plain_count(text):
    return len(WHOLE.encode(text or "", add_special_tokens=False))


def test_counts_equal_the_library(spark):
    docs = [tuple(r) for r in spark.read.parquet(f"{tables('sf0.001')}/documents.parquet").select("doc_id", "text").collect()]
    odd = [
        None, "", " ", "\n\t", "it's  I'LL we'd", "<|endoftext|>", "a<|startoftext|>b <|EndOfText|>", "é ́e", "ΟΔΟΣ İ ß",
        "東京都は広い。" * 50, "1234 5.6", "a\x1cb\x85c", "😀 🏳️‍🌈", "x" * 5000, "the end " * 200_000, "same", "same",
    ]
    rows = docs + [(-i, text) for i, text in enumerate(odd)] + [(None, "no id"), (None, "no id")]
    df = spark.createDataFrame([(*r, "x") for r in rows], "doc_id long, text string, n_tokens string")
    got = count_tokens(df).select("doc_id", "text", "n_tokens").collect()
    assert len(got) == len(rows)
    assert all(r.n_tokens == plain_count(r.text) for r in got)


def test_empty_table_and_table_without_words(spark):
    assert count_tokens(spark.createDataFrame([], "text string")).count() == 0
    assert count_tokens(spark.createDataFrame([(None,)], "text string")).first().n_tokens == 0


@settings(max_examples=300, deadline=None)
@given(st.text(st.sampled_from("aB'sz19 .,\n ́éΣß<|endoftext|>東"), max_size=40) | st.text(max_size=40))
def test_words_add_up(text):
    assert _Lengths(FILE, (b"", b"")).total(text.encode()) == plain_count(text)


def test_small_tiers_change_nothing(spark, monkeypatch):
    monkeypatch.setattr(token_counts, "ROOM", 3)
    monkeypatch.setattr(token_counts, "PIECE", 7)
    lengths = _Lengths(FILE, (b"the of", bytes([1, 1])))
    text = "the cat of the house sees the other cat of the garden, " * 5
    assert [lengths.total(text.encode()) for _ in range(3)] == [plain_count(text)] * 3
    assert lengths["the"[:3].encode()] == 1 and len(lengths) < 12
    assert [w for words in text_words(text.encode()) for w in words] == text.encode().split()


def test_frequent_words(spark):
    df = spark.createDataFrame([("b a b " + "long" * 40,), ("a b",), (None,)], "text string")
    assert [(bytes(r.word), r.times) for r in frequent_words(df, 2).collect()] == [(b"b", 3), (b"a", 2)]
