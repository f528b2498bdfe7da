"""Fixtures for the text operator tests."""

import pytest

from tests.support import read_table_rows


@pytest.fixture(scope="session")
def sample_docs(sample_dir):
    return read_table_rows(sample_dir, "documents")


@pytest.fixture(scope="session")
def sample_texts(sample_docs):
    return {row["doc_id"]: row["text"] for row in sample_docs}
