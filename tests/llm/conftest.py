import pytest

from tests.llm.texts import make_labelled_corpus, write_corpus


@pytest.fixture(scope="session")
def corpus():
    """Synthetic documents and their labels."""
    return make_labelled_corpus(1200)


@pytest.fixture(scope="session")
def corpus_source(corpus, tmp_path_factory):
    """Source directory containing the synthetic corpus."""
    return write_corpus(tmp_path_factory.mktemp("corpus"), *corpus)


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    """Source directory with no documents or labels."""
    return write_corpus(tmp_path_factory.mktemp("no_corpus"), [], [])
