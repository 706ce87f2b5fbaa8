"""Fixtures for the public tokenizers used as reference implementations."""

import pytest
import tokenizers

from glidepath.llm.queries import TOKENIZER_FILE
from glidepath.llm.tokens import get_vocabulary_path


@pytest.fixture(scope="session")
def plain_ids():
    """Return a function that encodes a whole text to token IDs directly with the `tokenizers` library."""
    tokenizer = tokenizers.Tokenizer.from_file(get_vocabulary_path(TOKENIZER_FILE))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
