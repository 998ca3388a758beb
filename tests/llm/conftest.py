import pytest

from tieweave.llm import jobs, joins
from tieweave.llm.bpe import Tokenizer


@pytest.fixture
def shuffled_joins(cluster_plans, monkeypatch):
    """Force shuffle joins to simulate a corpus with too many keys to broadcast."""
    monkeypatch.setattr(joins, "MAX_BROADCAST_BYTES", -1)


@pytest.fixture(scope="session")
def byte_tokenizer():
    return Tokenizer.from_file(jobs.BYTE_TOKENIZER)
