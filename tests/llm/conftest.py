import pytest

from acreline.llm import bpe


@pytest.fixture(scope="session")
def ranks() -> bpe.Ranks:
    return bpe.read_ranks()
