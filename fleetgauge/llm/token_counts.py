"""Count greedy longest-match subword tokens in linear time without materializing them.

Uses the automaton from Song et al., "Fast WordPiece Tokenization" (2021): a vocabulary trie in which each node has a
failure link (where matching resumes after a mismatch) and failure pops (the tokens emitted when following that link).
Since only counts are needed, each node stores the number of failure pops instead of a token list.
"""

import json
from collections import deque
from collections.abc import Iterable, Sequence
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fleetgauge.llm.tasks import apply_text_udf
from fleetgauge.llm.texts import Texts
from fleetgauge.llm.tokenizing import read_tokenizer

COUNT_COLUMNS = ("n_words", "n_tokens", "n_unknown")

_WORD_START, _INSIDE_WORD, _DEAD_END = 0, 1, -1


def _byte_level_alphabet() -> dict[str, int]:
    """Map byte-level vocabulary characters to bytes. Visible bytes keep their code point; the rest start at U+0100."""
    visible_bytes = [
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    ]
    remapped_bytes = sorted(set(range(256)) - set(visible_bytes))
    return {chr(byte): byte for byte in visible_bytes} | {
        chr(256 + i): byte for i, byte in enumerate(remapped_bytes)
    }


class PieceAutomaton:
    """Counts a word's tokens by greedy longest match: one `initial` piece followed by any `continuation` pieces."""

    def __init__(
        self,
        initial: Iterable[bytes],
        continuation: Iterable[bytes],
        tokenizer: Tokenizer | None = None,
    ):
        self._tokenizer = tokenizer
        children: list[dict[int, int]] = [{}, {}]
        terminal_nodes = set()
        for root, pieces in ((_WORD_START, initial), (_INSIDE_WORD, continuation)):
            for piece in pieces:
                node = root
                for byte in piece:
                    node = children[node].setdefault(byte, len(children))
                    if node == len(children):
                        children.append({})
                terminal_nodes.add(node)

        self._edges = {
            node << 8 | byte: child
            for node, edges in enumerate(children)
            for byte, child in edges.items()
        }
        self._failure = [_DEAD_END] * len(children)
        self._popped = [0] * len(children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent].items():
                link = (
                    (_INSIDE_WORD, 1)
                    if node in terminal_nodes
                    else self._fall_back(parent, byte)
                )
                self._failure[node], self._popped[node] = link
                queue.append(node)

    @classmethod
    def from_tokenizer(cls, path: str | None = None) -> Self:
        """Build an automaton from the vocabulary in a WordPiece or byte-level tokenizer file.

        For byte-level vocabularies, single bytes and tokens with a leading space can start a word, and tokens without
        a leading space can continue one, so no word is unknown. For WordPiece, the file's normalizer and pre-tokenizer
        produce the words.
        """
        config = json.loads(tokenizer_json := read_tokenizer(path))
        vocabulary = config["model"]["vocab"]
        if config["model"].get("type") == "WordPiece":
            prefix = config["model"]["continuing_subword_prefix"]
            continuation = [
                token.removeprefix(prefix).encode()
                for token in vocabulary
                if token.startswith(prefix)
            ]
            return cls(
                [token.encode() for token in vocabulary],
                continuation,
                Tokenizer.from_str(tokenizer_json),
            )
        if (config.get("pre_tokenizer") or {}).get("type") != "ByteLevel":
            raise ValueError(
                "Only WordPiece and byte-level vocabularies tell word starts from continuations"
            )
        char_to_byte = _byte_level_alphabet()
        tokens = [
            bytes(map(char_to_byte.get, token))
            for token in vocabulary
            if set(token) <= char_to_byte.keys()
        ]
        initial = [
            token.removeprefix(b" ")
            for token in tokens
            if token.startswith(b" ") or len(token) == 1
        ]
        return cls(initial, [token for token in tokens if not token.startswith(b" ")])

    def _fall_back(self, node: int, byte: int) -> tuple[int, int]:
        """Follow failure links from `node` until `byte` matches. Return the next node and the number of pieces popped."""
        n_popped = 0
        while self._failure[node] != _DEAD_END:
            n_popped += self._popped[node]
            node = self._failure[node]
            if child := self._edges.get(node << 8 | byte):
                return child, n_popped
        return _DEAD_END, 0

    def count(self, word: bytes) -> int:
        """Count the pieces in a non-empty word in a single pass. Return 0 if greedy matching fails."""
        node = _WORD_START
        n_pieces = 0
        edges = self._edges
        for byte in word:
            if child := edges.get(node << 8 | byte):
                node = child
                continue
            node, n_popped = self._fall_back(node, byte)
            if node == _DEAD_END:
                return 0
            n_pieces += n_popped
        while node not in (_INSIDE_WORD, _DEAD_END):
            n_pieces += self._popped[node]
            node = self._failure[node]
        return n_pieces if node == _INSIDE_WORD else 0

    def _prepared(self, text: bytes) -> str:
        """Normalize and pre-tokenize the text, joining the resulting words with spaces."""
        normalizer = self._tokenizer.normalizer
        pre_tokenizer = self._tokenizer.pre_tokenizer
        normalized = (
            normalizer.normalize_str(text.decode()) if normalizer else text.decode()
        )
        return (
            " ".join(word for word, _ in pre_tokenizer.pre_tokenize_str(normalized))
            if pre_tokenizer
            else normalized
        )

    def count_texts(self, texts: Texts) -> pa.StructArray:
        if self._tokenizer:
            texts = Texts.of(pa.array(map(self._prepared, texts), pa.large_string()))
        words = texts.words()
        n_pieces = np.fromiter(
            map(self.count, words.distinct.to_numpy(zero_copy_only=False)), np.int64
        )
        counts = [
            np.diff(words.bounds),
            words.total_by_text(np.maximum(n_pieces, 1)),
            words.total_by_text(n_pieces == 0),
        ]
        return pa.StructArray.from_arrays(counts, COUNT_COLUMNS)


def count_tokens(
    docs: DataFrame, automaton: PieceAutomaton, keep_cols: Sequence[str] = ("doc_id",)
) -> DataFrame:
    """Return `keep_cols` plus `n_words`, `n_tokens` and `n_unknown` for each row, without a shuffle.

    Words have no length limit and are split on ASCII whitespace unless a WordPiece tokenizer splits them differently.
    A word that cannot be tokenized with the vocabulary counts as one unknown token.

    Null or empty text has zero counts. Duplicate rows and rows with a null ID are counted normally.
    Extra columns are ignored regardless of name, and empty input produces empty output.
    """
    counts = apply_text_udf(
        automaton.count_texts, ", ".join(f"{name} long" for name in COUNT_COLUMNS)
    )
    return docs.select(
        *keep_cols, *(counts[name].alias(name) for name in COUNT_COLUMNS)
    )


def token_totals(
    docs: DataFrame, automaton: PieceAutomaton, group_cols: Sequence[str]
) -> DataFrame:
    """Return `n_documents` and the summed `count_tokens` counts grouped by `group_cols`, including null keys."""
    totals = (F.sum(name).alias(name) for name in COUNT_COLUMNS)
    return (
        count_tokens(docs, automaton, group_cols)
        .groupBy(*group_cols)
        .agg(F.count("*").alias("n_documents"), *totals)
    )
