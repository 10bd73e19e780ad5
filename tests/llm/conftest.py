import pytest
from tokenizers import Tokenizer

from swapmeet.llm.tokens.encoding import resolve_tokenizer_path


@pytest.fixture(scope="session")
def tokenizer():
    return Tokenizer.from_file(str(resolve_tokenizer_path(None)))


@pytest.fixture(scope="session")
def library_ids(tokenizer):
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
