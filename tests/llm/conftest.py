import pyarrow.parquet as pq
import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return str(data_root / "sf0.01")


@pytest.fixture(scope="session")
def sample(sample_dir):
    """Return a reader that loads a sample table as a dict mapping its first column to a given column."""

    def read_column(table_name: str, column: str) -> dict:
        arrow_table = pq.read_table(f"{sample_dir}/{table_name}.parquet")
        return dict(zip(arrow_table[0].to_pylist(), arrow_table[column].to_pylist()))

    return read_column


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Edge cases: nulls in every column, empty, unusual and very long texts, a duplicate row and column name clashes."""
    return with_clashing_columns(documents(spark, EDGE_CASE_ROWS).coalesce(2))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
