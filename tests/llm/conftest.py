"""Shared tokenizer fixtures."""

import pytest
from tokenizers import Tokenizer

from tallyfit.llm.bpe import Vocabulary, tokenizer_file
from tallyfit.llm.queries import TOKENIZER_FILE


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_json(tokenizer_file(TOKENIZER_FILE))


@pytest.fixture(scope="session")
def tokenizer():
    reference_tokenizer = Tokenizer.from_file(str(tokenizer_file(TOKENIZER_FILE)))
    reference_tokenizer.encode_special_tokens = True
    return reference_tokenizer
