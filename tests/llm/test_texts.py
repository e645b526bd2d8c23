"""Tests that batched word splitting and tokenization match processing each text individually."""

import os
import sys
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from fleetgauge.llm import texts as texts_module
from fleetgauge.llm import tokenizing
from fleetgauge.llm.texts import Texts, iter_text_chunks
from fleetgauge.llm.tokenizing import Encoder, encoder_for, read_tokenizer
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_prose

ALL_WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(sys.maxunicode))))
TRICKY_TEXTS = st.lists(
    st.text("   \n'''srelltA1.,-é東𝒳\0" + ALL_WHITE_SPACE, max_size=25) | st.text(),
    max_size=6,
)


def as_texts(texts: list[str]) -> Texts:
    return Texts.of(pa.array(["skipped", *texts], pa.string())[1:])


def encode_per_text(encoder: Encoder, texts: list[str]) -> list[list[int]]:
    token_ids, offsets = encoder.encode(as_texts(texts), 7)
    return [token_ids[start:end].tolist() for start, end in pairwise(offsets)]


@given(TRICKY_TEXTS)
@settings(deadline=None, database=None)
def test_words_do_not_cross_text_boundaries(texts):
    words = as_texts(texts).words()
    actual = words.distinct.take(words.numbers).to_pylist()
    assert [actual[start:end] for start, end in pairwise(words.bounds)] == [
        text.encode().split() for text in texts
    ]
    assert as_texts(texts).count_words().tolist() == [
        len(text.encode().split()) for text in texts
    ]


@given(TRICKY_TEXTS)
@settings(deadline=None, database=None, max_examples=500)
def test_cached_word_encoding_matches_full_text_encoding(encode, texts):
    assert encode_per_text(encoder_for(read_tokenizer()), texts) == [
        [*encode(text), 7] for text in texts
    ]


def test_cache_eviction_does_not_change_token_ids(encode, monkeypatch):
    monkeypatch.setattr(tokenizing, "REMEMBERED_STRETCHES", 10)
    encoder = Encoder(read_tokenizer())
    for text in [
        generate_prose(1),
        generate_prose(2),
        generate_prose(1),
        *EDGE_CASE_TEXTS[1:],
    ]:
        assert encode_per_text(encoder, [text]) == [[*encode(text), 7]]


def test_tokenizer_with_normalizer_encodes_full_texts():
    tokenizer_json = read_tokenizer(
        str(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    )
    reference_tokenizer = Tokenizer.from_str(tokenizer_json)
    texts = ["", "Hello   WORLD.", generate_prose(1)]
    expected = [
        [*reference_tokenizer.encode(text, add_special_tokens=False).ids, 7]
        for text in texts
    ]
    assert encode_per_text(Encoder(tokenizer_json), texts) == expected


def test_chunks_respect_byte_limit_without_splitting_long_texts(monkeypatch):
    monkeypatch.setattr(texts_module, "CHUNK_BYTES", 4)
    chunks = [
        list(chunk)
        for _, chunk in iter_text_chunks(
            pa.array(["ab", "", "cd", "e", "too long", "f"])
        )
    ]
    assert chunks == [[b"ab", b"", b"cd"], [b"e"], [b"too long"], [b"f"]]
