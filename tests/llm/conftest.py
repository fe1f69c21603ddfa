import pyarrow.parquet as pq
import pytest


@pytest.fixture(scope="session")
def documents(city) -> list[dict]:
    """Return the rows of the shared documents table."""
    return pq.read_table(f"{city}/documents.parquet").to_pylist()


@pytest.fixture(scope="session")
def labels(city) -> dict[int, dict]:
    """Return the rows of the shared labels table, keyed by ``doc_id``."""
    return {
        row["doc_id"]: row
        for row in pq.read_table(f"{city}/labels.parquet").to_pylist()
    }
