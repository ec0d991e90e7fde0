"""Fixtures for the corpus operator tests."""

import os

import pytest
from tokenizers import Tokenizer

from commitlake.llm.bpe import DEFAULT_FILE, ByteBpe


@pytest.fixture(scope="session")
def vocabulary() -> ByteBpe:
    return ByteBpe.load()


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    """Load the same vocabulary with `tokenizers`, the reference for expected token IDs."""
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))
