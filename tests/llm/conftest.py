import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def corpus_dir(sample_dir) -> str:
    return str(sample_dir)


@pytest.fixture(scope="session")
def corpus(corpus_dir) -> list[dict]:
    """Return the sample documents as dicts, sorted by ``doc_id``."""
    return (
        pq.read_table(f"{corpus_dir}/documents.parquet").sort_by("doc_id").to_pylist()
    )
