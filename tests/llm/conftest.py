"""Fixtures for this package's BPE encoder, the reference tokenizer and an edge-case corpus."""

import os

import pytest
from tokenizers import Tokenizer

from tapwarden.llm.bpe import Encoder
from tapwarden.llm.vocabulary import DEFAULT_FILE, Vocabulary
from tapwarden.sources.tables import write_table
from tests.llm.corpora import EDGE_CASE_ROWS, documents


@pytest.fixture(scope="session")
def vocabulary() -> Vocabulary:
    return Vocabulary.load()


@pytest.fixture(scope="session")
def encoder(vocabulary) -> Encoder:
    return Encoder(vocabulary)


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_FILE))


@pytest.fixture(scope="session")
def odd_corpus_dir(spark, tmp_path_factory) -> str:
    """Directory whose ``documents`` table contains the edge-case rows."""
    folder = str(tmp_path_factory.mktemp("odd-corpus"))
    write_table(documents(spark, EDGE_CASE_ROWS), folder, "documents")
    return folder
