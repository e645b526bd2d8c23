"""Tests for the token-counting automaton against naive greedy matching and the `tokenizers` library."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer
from tokenizers.models import WordPiece
from tokenizers.normalizers import BertNormalizer
from tokenizers.pre_tokenizers import BertPreTokenizer, WhitespaceSplit

from fleetgauge.llm.texts import Texts
from fleetgauge.llm.token_counts import PieceAutomaton, count_tokens, token_totals
from tests.compare import assert_rows, get_physical_plan
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_prose,
    with_invalid_rows,
)

PIECES = st.sets(st.text("abc", min_size=1, max_size=5).map(str.encode), max_size=20)


def count_greedy_tokens(
    word: bytes, initial_pieces: set[bytes], continuation_pieces: set[bytes]
) -> int:
    n_pieces, start = 0, 0
    while start < len(word):
        match_lengths = [
            len(piece)
            for piece in (continuation_pieces if start else initial_pieces)
            if word.startswith(piece, start)
        ]
        if not match_lengths:
            return 0
        n_pieces, start = n_pieces + 1, start + max(match_lengths)
    return n_pieces


@given(
    PIECES, PIECES, st.lists(st.text("abc", min_size=1, max_size=12).map(str.encode))
)
@settings(deadline=None, database=None, max_examples=400)
def test_automaton_counts_match_greedy_tokenization(
    initial_pieces, continuation_pieces, words
):
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    assert [automaton.count(word) for word in words] == [
        count_greedy_tokens(word, initial_pieces, continuation_pieces) for word in words
    ]


def test_wordpiece_counts_match_tokenizers_library(tmp_path):
    vocab = [
        "[UNK]",
        "th",
        "ther",
        "er",
        "on",
        "an",
        "ing",
        "##er",
        "##on",
        "##erin",
        "##g",
        "##th",
        "##an",
        "##,",
    ]
    tokenizer = Tokenizer(
        WordPiece({piece: token_id for token_id, piece in enumerate(vocab)})
    )
    tokenizer.pre_tokenizer = WhitespaceSplit()
    tokenizer.save(path := str(tmp_path / "pieces.json"))
    texts = [generate_prose(seed) for seed in range(5)] + ["##er"]
    counts = (
        PieceAutomaton.from_tokenizer(path)
        .count_texts(Texts.of(pa.array(texts)))
        .to_pylist()
    )
    expected = [
        (len(token_ids), token_ids.count(0))
        for token_ids in (tokenizer.encode(text).ids for text in texts)
    ]
    assert [(row["n_tokens"], row["n_unknown"]) for row in counts] == expected


def test_wordpiece_counts_use_configured_normalizer_and_pre_tokenizer(spark, tmp_path):
    vocab = ["[UNK]", "hello", "world", "##s", ",", "!", "ecole"]
    tokenizer = Tokenizer(
        WordPiece({piece: token_id for token_id, piece in enumerate(vocab)})
    )
    tokenizer.normalizer, tokenizer.pre_tokenizer = BertNormalizer(), BertPreTokenizer()
    tokenizer.save(path := str(tmp_path / "pieces.json"))
    rows = list(enumerate(["Hello, worlds!", *EDGE_CASE_TEXTS[:6]]))
    encoded = [(doc_id, tokenizer.encode(text or "").ids) for doc_id, text in rows]
    counts_df = count_tokens(
        documents(spark, rows), PieceAutomaton.from_tokenizer(path)
    ).drop("n_words")
    assert_rows(
        counts_df,
        [(doc_id, len(token_ids), token_ids.count(0)) for doc_id, token_ids in encoded],
    )


def test_byte_level_vocabulary_has_no_unknown_words():
    automaton = PieceAutomaton.from_tokenizer()
    assert [
        automaton.count(word) for word in (b"hello", b"hello,", b"tokenization")
    ] == [1, 2, 2]
    assert all(automaton.count(word.encode()) for word in ("𝒳", "\0", "東京", "ÿÿÿ"))


def test_every_row_is_counted_in_one_pass(spark):
    initial_pieces = {b"one", b"long", b"x", b"e"}
    continuation_pieces = {b"xxx", b"x", b"nd"}
    automaton = PieceAutomaton(initial_pieces, continuation_pieces)
    rows = with_invalid_rows(list(enumerate(EDGE_CASE_TEXTS)))
    piece_counts = [
        [
            count_greedy_tokens(word, initial_pieces, continuation_pieces)
            for word in (text or "").encode().split()
        ]
        for _, text in rows
    ]
    expected = [
        (len(counts), sum(counts) + counts.count(0), counts.count(0))
        for counts in piece_counts
    ]
    counts_df = count_tokens(documents(spark, rows), automaton)
    assert_rows(
        counts_df,
        [
            (doc_id, *doc_counts)
            for (doc_id, _), doc_counts in zip(rows, expected, strict=True)
        ],
    )
    assert (
        "Exchange" not in get_physical_plan(counts_df)
        and get_physical_plan(counts_df).count("of_texts(") == 1
    )
    totals_df = token_totals(documents(spark, rows), automaton, ["label"])
    assert_rows(
        totals_df, [("mine", len(rows), *map(sum, zip(*expected, strict=True)))]
    )
    assert count_tokens(documents(spark, []), automaton).isEmpty()
