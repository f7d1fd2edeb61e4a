"""Shared corpus and tokenizer fixtures for the corpus operator tests."""

import pytest

from riskweave.llm.corpus import DOCUMENTS, load_tokenizer_json
from riskweave.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm.corpora import EDGE_CASE_TEXTS, documents
from tests.support import read_table, write_table


@pytest.fixture(scope="session")
def corpus_rows(tiny_tables) -> list[dict]:
    """The smallest sample corpus, followed by edge-case texts with null languages and sources."""
    sample_rows = read_table(tiny_tables, DOCUMENTS).to_pylist()
    return sample_rows + documents(EDGE_CASE_TEXTS, first_id=1000)


@pytest.fixture(scope="session")
def corpus(corpus_rows, tmp_path_factory) -> str:
    """A directory containing ``corpus_rows`` as the ``documents`` table, split into three files."""
    data_dir = tmp_path_factory.mktemp("corpus")
    for part in range(3):
        write_table(data_dir, DOCUMENTS, corpus_rows[part::3])
    return str(data_dir)


@pytest.fixture(scope="session")
def byte_bpe() -> str:
    return load_tokenizer_json(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_bpe() -> str:
    return load_tokenizer_json(WORD_TOKENIZER)


@pytest.fixture
def no_broadcasts(monkeypatch, many_partitions):
    """Lower the size limits so that small corpora exercise the large-scale code paths."""
    monkeypatch.setattr("riskweave.execution.MAX_BROADCAST_ROWS", 0)
    monkeypatch.setattr("riskweave.llm.joins.MIN_ROWS_PER_SALT", 8)
    monkeypatch.setattr("riskweave.llm.ragged.BLOCK_BYTES", 5_000)
