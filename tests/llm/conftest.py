"""Reference tokenizer fixture for the corpus tests."""

from collections.abc import Callable

import pytest
from tokenizers import Tokenizer

from fleetgauge.llm.tokenizing import read_tokenizer


@pytest.fixture(scope="session")
def encode() -> Callable[[str | None], list[int]]:
    """Return a function that encodes a whole text to token ids directly with the tokenizers library."""
    tokenizer = Tokenizer.from_str(read_tokenizer())
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
