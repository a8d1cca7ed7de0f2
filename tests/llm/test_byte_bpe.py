"""Byte-level BPE against a public encoder with the same vocabulary, and exact round trips."""

import os

import numpy as np
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cadenza.llm import byte_bpe

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
RANKS = byte_bpe.read_ranks(None, VOCABULARY)
KNOWN = tiktoken.Encoding("own", pat_str=byte_bpe.PATTERN, mergeable_ranks=RANKS, special_tokens={})
PAIRS = byte_bpe.BytePairs(RANKS, most=50)


def ids(text):
    import regex
    import pyarrow as pa

    return np.frombuffer(next(PAIRS.encode_texts(pa.array([text]), regex.compile(byte_bpe.PATTERN))), "<u4").tolist()


@settings(max_examples=300, deadline=None)
@given(st.one_of(st.text(), st.text("aeth ou's\n\t.é1"), st.text("ab"), st.text(" \n\x1c　x")))
def test_equals_public_encoder(text):
    assert ids(text) == KNOWN.encode_ordinary(text)
    assert byte_bpe.decode_ids(np.array(ids(text), "<u4").tobytes(), PAIRS.tokens) == text.encode()


@pytest.mark.parametrize("text", ["a" * 5_000, "ab" * 2_000, "<|endoftext|>", " " * 3_000 + "x", "thhawhon" * 900, "🙂é漢" * 500])
def test_long_pieces(text):
    assert ids(text) == KNOWN.encode_ordinary(text)


def test_table(spark):
    rows = [(1, "The hat's on", "kept"), (None, None, None), (3, "", "x"), (1, "The hat's on", "kept"), (4, "é" * 9, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, IDS string")
    out = byte_bpe.decode(byte_bpe.encode(docs, RANKS), RANKS)
    assert out.columns == ["doc_id", "text", "ids", "decoded"]
    got = out.collect()
    assert len(got) == 5
    for row in got:
        assert bytes(row.decoded).decode() == (row.text or "")
        assert np.frombuffer(row.ids, "<u4").tolist() == KNOWN.encode_ordinary(row.text or "")
    assert byte_bpe.encode(docs.filter(F.lit(False)), RANKS).count() == 0
