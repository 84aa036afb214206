"""Fixtures that load the public vocabulary with both this library and ``tokenizers``."""

import os

import pytest
from tokenizers import Tokenizer

from ownergraph.llm.bpe import DEFAULT_VOCABULARY, Vocabulary


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary()


@pytest.fixture(scope="session")
def library_tokenizer():
    return Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
    )


@pytest.fixture(scope="session")
def library_ids(library_tokenizer):
    return lambda text: library_tokenizer.encode(
        text or "", add_special_tokens=False
    ).ids
