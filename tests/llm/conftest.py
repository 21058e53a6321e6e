"""Shared tokenizer fixtures for the corpus tests."""

import os

import pytest
from tokenizers import Tokenizer

from hazemill.llm.byte_pairs import BytePairTokenizer
from hazemill.llm.lattice import Vocabulary
from hazemill.llm.tables import BYTE_PAIR_FILE, PIECE_FILE, get_tokenizer_path


@pytest.fixture(scope="session", autouse=True)
def tokenizer_folder() -> None:
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("Set TOKENIZER_DIR to the folder of the tokenizer files")


@pytest.fixture(scope="session")
def byte_pairs() -> BytePairTokenizer:
    return BytePairTokenizer(get_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="session")
def library() -> Tokenizer:
    """Load the same BPE tokenizer directly with ``tokenizers``, as a reference on unchunked text."""
    return Tokenizer.from_file(get_tokenizer_path(BYTE_PAIR_FILE))


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load(get_tokenizer_path(PIECE_FILE))
