"""Encode text as token ids using a tokenizer file from the `tokenizers` library.

Nearly all words in a corpus are repeats. A byte-level tokenizer encodes each word independently, so texts are split
into segments (stretches) at boundaries no token can span, and only segments missing from the worker's cache are
passed to the library. The resulting ids are identical to those from encoding each text in full.
"""

import json
import os
import string
from collections.abc import Callable
from functools import lru_cache
from itertools import batched, chain, islice
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from fleetgauge.llm.texts import WHITE_SPACE, Texts, sizes_to_bounds, byte_table

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

# Token ids are passed between Spark operators as binary values with this dtype.
ID_TYPE = np.dtype("<u4")

# These limits keep each worker's cache of encoded segments at about 150 MB.
REMEMBERED_STRETCHES = 1_000_000
LONGEST_REMEMBERED = 32

# Limit the batch size because the library uses several hundred bytes per token in a call.
STRETCHES_PER_CALL = 512

# Split between two bytes whose masks share a bit: 1 before whitespace, 2 between a word and punctuation.
_BEFORE_CUT = byte_table(
    {
        bytes(range(0x21, 0x7F)) + bytes(range(0x80, 0xC0)): 1,
        (string.ascii_letters + string.digits).encode(): 3,
    }
)
_AFTER_CUT = byte_table({WHITE_SPACE: 1, string.punctuation.encode(): 2})
# The second-to-last bytes of all non-ASCII whitespace characters. Never split after a character that has one.
_TWO_BEFORE_CUT = byte_table({b"\x80\x81\x9a\xc2": 0}, default=3)


def read_tokenizer(path: str | None = None) -> str:
    """Read a tokenizer definition, defaulting to the byte-level tokenizer in `TOKENIZER_DIR`.

    Only the driver needs the file: tasks receive its contents, whose size is independent of the corpus.
    """
    return Path(path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)).read_text(
        encoding="utf-8"
    )


class EncodedTexts(NamedTuple):
    """Concatenated token ids for a batch of texts. The ids of text `i` are `ids[bounds[i]:bounds[i + 1]]`."""

    ids: np.ndarray
    bounds: np.ndarray

    def as_bytes(self) -> Texts:
        return Texts(
            self.ids.astype(ID_TYPE, copy=False).tobytes(),
            self.bounds * ID_TYPE.itemsize,
        )

    def to_arrow(self) -> pa.BinaryArray:
        return self.as_bytes().to_arrow().cast(pa.binary())


def _is_plain_byte_level(config: dict) -> bool:
    """Return whether the tokenizer encodes each word independently, into tokens that exactly match its bytes."""
    pre_tokenizer = config.get("pre_tokenizer") or {}
    model = config["model"]
    return (
        pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not config.get("normalizer")
        and model.get("type") == "BPE"
        and not any(
            model.get(name)
            for name in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and all(char in model["vocab"] for char in ByteLevel.alphabet())
        and all(token["special"] for token in config.get("added_tokens", []))
    )


class Encoder:
    """Encodes full texts without adding special tokens. Special token strings in the input are treated as text."""

    def __init__(self, definition: str):
        self._word_by_word = _is_plain_byte_level(json.loads(definition))
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = True
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        vocabulary = self._tokenizer.get_vocab()
        self.n_ids = max(vocabulary.values()) + 1
        self._token_sizes = np.zeros(self.n_ids, np.int64)
        self._token_sizes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        self._remembered: dict[bytes, bytes] = {}

    def encode(self, texts: Texts, end_id: int) -> EncodedTexts:
        """Encode each text and append `end_id` to its token ids."""
        ids, bounds = (
            self._encode_stretches(texts)
            if self._word_by_word
            else self._encode_whole(texts)
        )
        return EncodedTexts(
            np.insert(ids, bounds[1:], end_id), bounds + np.arange(len(bounds))
        )

    def _encode_whole(self, texts: Texts) -> EncodedTexts:
        ids = [
            self._tokenizer.encode(text.decode(), add_special_tokens=False).ids
            for text in texts
        ]
        return EncodedTexts(
            np.fromiter(chain.from_iterable(ids), ID_TYPE),
            sizes_to_bounds([len(seq) for seq in ids]),
        )

    def _encode_stretches(self, texts: Texts) -> EncodedTexts:
        is_boundary = np.zeros(len(texts.data) + 1, bool)
        is_boundary[2:-1] = (
            texts.classify(_TWO_BEFORE_CUT)[:-2]
            & texts.classify(_BEFORE_CUT)[1:-1]
            & texts.classify(_AFTER_CUT)[2:]
        )
        is_boundary[texts.bounds] = True
        segment_bounds = np.flatnonzero(is_boundary)
        segments = Texts(texts.data, segment_bounds).to_arrow().dictionary_encode()
        unique_encodings = self._look_up(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        encoded = Texts.of(
            pa.array(unique_encodings, pa.large_binary()).take(segments.indices)
        )
        bounds = (
            encoded.bounds[np.searchsorted(segment_bounds, texts.bounds)]
            // ID_TYPE.itemsize
        )
        return EncodedTexts(np.frombuffer(encoded.data, ID_TYPE), bounds)

    def _look_up(self, segments: list[bytes]) -> list[bytes]:
        if len(self._remembered) > REMEMBERED_STRETCHES:
            # Frequent segments tend to be cached first, so evict the newer half.
            self._remembered = dict(
                islice(self._remembered.items(), REMEMBERED_STRETCHES // 2)
            )
        encodings = list(map(self._remembered.get, segments))
        for miss_indices in batched(
            [i for i, ids in enumerate(encodings) if ids is None], STRETCHES_PER_CALL
        ):
            misses = [segments[i] for i in miss_indices]
            for i, segment, ids in zip(
                miss_indices, misses, self._encode_each(misses).as_bytes(), strict=True
            ):
                encodings[i] = ids
                if len(segment) <= LONGEST_REMEMBERED:
                    self._remembered[segment] = ids
        return encodings

    def _encode_each(self, segments: list[bytes]) -> EncodedTexts:
        words = list(map(bytes.decode, segments))
        [encoding] = self._tokenizer.encode_batch_fast(
            [words], is_pretokenized=True, add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        return EncodedTexts(
            ids,
            np.searchsorted(
                sizes_to_bounds(self._token_sizes[ids]),
                sizes_to_bounds(list(map(len, segments))),
            ),
        )


@lru_cache(maxsize=1)
def encoder_for(definition: str) -> Encoder:
    """Return this worker's encoder, which is reused so that its segment cache persists across tasks."""
    return Encoder(definition)


def make_token_counter(
    tokenizer_path: str | None = None,
) -> Callable[[Texts], np.ndarray]:
    """Build an executor-side function that counts the tokens in each text, excluding the end token."""
    definition = read_tokenizer(tokenizer_path)
    return (
        lambda texts: np.diff(encoder_for(definition).encode(texts, end_id=0).bounds)
        - 1
    )
