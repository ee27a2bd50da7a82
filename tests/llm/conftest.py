import pyarrow.parquet as pq
import pytest
import tiktoken

from labourtide.llm.byte_pairs import SPLIT_PATTERN
from labourtide.llm.jobs import load_byte_ranks


@pytest.fixture(scope="session")
def ranks():
    return load_byte_ranks()


@pytest.fixture(scope="session")
def library_encoder(ranks):
    """Return a reference tiktoken encoder built from the same vocabulary."""
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="session")
def shared_texts(data_dir):
    """Map each ``doc_id`` in the shared test dataset to its text."""
    table = pq.read_table(f"{data_dir}/documents.parquet")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))
