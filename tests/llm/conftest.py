"""Fixtures for the corpus operator tests."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tallybrook.llm.queries import BYTE_VOCABULARY, WORD_VOCABULARY
from tests.llm.corpus import (
    CONFLICTING_COLUMN_NAMES,
    make_edge_case_documents,
    write_documents,
)
from tests.support import data_dir


@pytest.fixture(scope="session", params=["stored", "awkward", "empty"])
def corpus(request, tmp_path_factory):
    """Return a data folder and the rows of its ``documents`` table.

    Generated corpora include extra columns whose names conflict with the operators' own.
    """
    if request.param == "stored":
        folder = data_dir("sf0.001")
        return folder, pq.read_table(f"{folder}/documents.parquet").to_pylist()
    rows = make_edge_case_documents() if request.param == "awkward" else []
    return (
        write_documents(
            tmp_path_factory.mktemp("corpus"), rows, CONFLICTING_COLUMN_NAMES
        ),
        rows,
    )


@pytest.fixture(scope="session")
def word_tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], WORD_VOCABULARY)))


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], BYTE_VOCABULARY)))
