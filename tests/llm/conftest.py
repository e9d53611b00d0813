"""Fixtures for test corpora and a seeded random generator for synthetic text."""

import random

import pytest

from tests.llm.made_up import random_text, write_corpus, write_edge_case_corpus


@pytest.fixture
def rng() -> random.Random:
    return random.Random(0)


@pytest.fixture(scope="session")
def odd_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_edge_case_corpus(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_corpus(tmp_path_factory.mktemp("empty-corpus"))


@pytest.fixture(scope="session")
def unkeyed_corpus(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a corpus of five documents and five pages with duplicate and null IDs."""
    text = random_text(random.Random(1), 400)
    id_text_pairs = [(1, text), (1, text), (2, text), (None, text), (None, None)]
    return write_corpus(
        tmp_path_factory.mktemp("unkeyed-corpus"),
        documents=[(key, text, text and "en") for key, text in id_text_pairs],
        pages=[(key, None, text) for key, text in id_text_pairs],
        benchmark=[(None, "nowhere to be found")] * 2,
        labels=[(1, 1), (1, 0), (2, 0), (None, 1)],
    )
