"""Ids and texts equal the sentencepiece library's, for any text."""

from __future__ import annotations

import os

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from lakeforge.llm import pieces

MODEL = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
LIBRARY = SentencePieceProcessor(model_file=MODEL)
TABLE = pieces.read_model(MODEL)

TEXTS = [
    "", " ", "   ", "\n", "a", "  a  b ", "a\tb\n c\n\n", "ﬁ ½ Ａ　x", "日本語𝒳 ﷺ", "\x00a\x01", "▁a ▁", "a▁b", "<s> hi </s> <0x41>",
    " " * 3000, "x" * 3000, "abracadabra" * 300, "The quick brown fox, jumping over 12,345 lazy dogs!\n" * 50,
    "supercalifragilisticexpialidocious" * 40 + " tail",
]


def encoded(texts):
    ids, lengths = pieces.Encoder(TABLE).encode(texts)
    ends = lengths.cumsum()
    return [ids[e - n : e].tolist() for e, n in zip(ends, lengths)]


def test_odd_texts():
    assert encoded(TEXTS) == LIBRARY.encode(TEXTS)


@settings(max_examples=200, deadline=None)
@given(st.lists(st.one_of(st.text(max_size=60), st.text("ab the▁ing\n .", max_size=80)), max_size=5))
def test_any_text(texts):
    assert encoded(texts) == LIBRARY.encode(texts)
    assert [pieces.decode_ids(TABLE, ids) for ids in LIBRARY.encode(texts)] == [LIBRARY.decode(ids) for ids in LIBRARY.encode(texts)]


@settings(max_examples=200, deadline=None)
@given(st.text("abcdefghinorst", min_size=2, max_size=600))
def test_long_words_merge_in_the_same_order(word):
    ids, _ = TABLE.to_ids(TABLE.merge_long(" " + word), pieces.np.array([0]))
    assert ids.tolist() == LIBRARY.encode(word)


@pytest.mark.parametrize("ids", [[], [0], [1, 2], [228, 132], [229, 3, 229], [259, 261], [3 + 0xC3, 3 + 0xA9]])
def test_any_ids_decode(ids):
    assert pieces.decode_ids(TABLE, ids) == LIBRARY.decode(ids)


def test_columns(spark):
    rows = [(i, t) for i, t in enumerate([*TEXTS, None, None])]
    df = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    out = df.withColumn("ids", pieces.encode(spark, TABLE, F.col("text"))).withColumn("back", pieces.decode(spark, TABLE, F.col("ids")))
    for row in out.collect():
        assert row.ids == LIBRARY.encode(row.text or "")
        assert row.back == LIBRARY.decode(row.ids)
