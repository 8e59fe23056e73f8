import pytest
from reelbook.llm.bpe import Vocabulary
from reelbook.llm.dataset import tokenizer_file
from tests.llm.corpus import make_edge_case_tables, write_corpus


@pytest.fixture(scope="session")
def awkward_corpus(tmp_path_factory):
    return write_corpus(
        tmp_path_factory.mktemp("awkward_corpus"), make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_corpus(tmp_path_factory):
    return write_corpus(tmp_path_factory.mktemp("empty_corpus"), {})


@pytest.fixture(scope="session")
def sample_corpus(sample_dir):
    return sample_dir


@pytest.fixture(scope="session")
def vocabulary():
    return Vocabulary.from_ranks(tokenizer_file("byte_bpe_50k.tiktoken"))
