"""Fixtures for the default tokenizer, as an ``Encoder`` and directly from the tokenizers library."""

import os
from collections.abc import Callable
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from flightlab.llm.encoding import DEFAULT_TOKENIZER, Encoder


@pytest.fixture
def encoder() -> Encoder:
    return Encoder()


@pytest.fixture(scope="session")
def library_ids() -> Callable[[str | None], list[int]]:
    tokenizer = Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    )
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
