"""Shared tokenizer and sample text fixtures."""

import pytest
from tokenizers import Tokenizer

from cellcast.llm.merges import read_vocabulary_file
from cellcast.llm.queries import WORD_TOKENIZER_FILE
from cellcast.llm.word_bpe import WordBpe
from tests.llm.support import read_rows


@pytest.fixture(scope="session")
def sample_docs(small_dir: str) -> list[tuple[int, str]]:
    return read_rows(small_dir, "documents", "doc_id", "text")


@pytest.fixture(scope="session")
def long_text(sample_docs: list[tuple[int, str]]) -> str:
    return "\n".join(text for _, text in sample_docs)


@pytest.fixture(scope="session")
def word_bpe() -> WordBpe:
    return WordBpe.load(WORD_TOKENIZER_FILE)


@pytest.fixture(scope="session")
def library_ids():
    """Return a function that encodes text to reference token IDs using the ``tokenizers`` library."""
    tokenizer = Tokenizer.from_buffer(read_vocabulary_file(WORD_TOKENIZER_FILE))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids
