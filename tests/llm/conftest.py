"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest

from orderloom.llm.token_counts import DEFAULT_VOCABULARY, make_token_counter


@pytest.fixture(scope="session")
def count():
    """Return a function that counts tokens by encoding the full text."""
    return make_token_counter(
        Path(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY).read_bytes()
    )
