from __future__ import annotations

import pytest
from tokenizers import Tokenizer

from stowline.llm.queries import TOKENIZER
from stowline.llm.tokens import Vocabulary, get_tokenizer_path


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.from_file(get_tokenizer_path(TOKENIZER), end_id=1)


@pytest.fixture(scope="session")
def ids_of():
    """Return a function that encodes text to token IDs with the raw tokenizer, without EOS."""
    tokenizer = Tokenizer.from_file(get_tokenizer_path(TOKENIZER))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
