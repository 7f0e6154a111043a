"""Fixtures for the corpus tests."""

import os
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from shelfcast.llm.tokenizing import DEFAULT_TOKENIZER_FILE, TOKENIZER_DIR_ENV_VAR


@pytest.fixture(scope="session")
def tokenizer_folder() -> Path:
    if TOKENIZER_DIR_ENV_VAR not in os.environ:
        pytest.fail(
            f"Set {TOKENIZER_DIR_ENV_VAR} to the folder that holds {DEFAULT_TOKENIZER_FILE}.",
            pytrace=False,
        )
    return Path(os.environ[TOKENIZER_DIR_ENV_VAR])


@pytest.fixture(scope="session")
def encode(tokenizer_folder):
    """A function that encodes a whole text to token IDs by calling the tokenizer directly."""
    tokenizer = Tokenizer.from_file(str(tokenizer_folder / DEFAULT_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
