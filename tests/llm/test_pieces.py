"""Token ids of a sentencepiece model: the library's own ids, whatever the text."""

import random

import numpy as np
import pytest

from matchday.llm.pieces import decode_ids, encode_texts, encoder, read_model

# Texts made up for the test: spaces in runs, characters that are no piece, spelt-out special tokens.
SNIPPETS = ["▁", " ", "  ", "    ", "a", "b", "th", "the", "\n", "\t", ".", ",", "12", "é", "é", "中", "文",
            "😀", "\x00", "ß", "_", "<s>", "<0x0A>", "==", "\r\n", "'s", "//", "İ", " ", "²."]


@pytest.fixture(scope="module")
def model():
    return read_model()


def test_ids_equal_the_library(model):
    own, pick = encoder(model), random.Random(7)
    texts = ["".join(pick.choices(SNIPPETS, k=pick.randint(0, 40))) for _ in range(5000)]
    texts += [" " * 100, "a" * 1000, "ab" * 500, "=" * 777, "the cat " * 50_000]
    for text, ids in zip(texts, own.library.encode(texts)):
        assert np.frombuffer(own.encode(text), np.int32).tolist() == ids, repr(text[:80])


def test_every_prefix_ends_with_the_last_piece_of_its_encoding(model):
    own = encoder(model)
    text = "▁unbelievable"
    last = own.last_pieces(text)
    assert [last[n] for n in range(1, len(text) + 1)] == [
        own.merge(text[:n])[-1] for n in range(1, len(text) + 1)]


def test_rows_and_columns_are_kept(spark, model):
    rows = [(1, "Some  text.\n", "x", 5), (1, "Some  text.\n", "x", 5), (2, None, None, None), (None, "", "y", 6)]
    docs = spark.createDataFrame(rows, "id int, text string, `a.b` string, IDS int")
    encoded = encode_texts(docs, model)
    assert encoded.columns == ["id", "a.b", "ids"]
    library = encoder(model).library
    assert sorted(encoded.collect(), key=str) == sorted(
        [(r[0], r[2], library.encode(r[1] or "")) for r in rows], key=str)
    back = decode_ids(encoded, model)
    assert sorted(back.collect(), key=str) == sorted([(r[0], r[2], r[1] or "") for r in rows], key=str)


def test_empty_table(spark, model):
    docs = spark.createDataFrame([], "id int, text string")
    assert decode_ids(encode_texts(docs, model), model).collect() == []
