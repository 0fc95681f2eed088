import pytest

from tests.llm.corpus import EDGE_CASE_ROWS, documents, with_clashing_columns


@pytest.fixture(scope="session")
def odd_docs(spark, tmp_path_factory):
    """Return edge-case documents: nulls, empty and very long texts, duplicate rows and IDs, and colliding column names."""
    folder = str(tmp_path_factory.mktemp("odd") / "documents")
    documents(spark, EDGE_CASE_ROWS).repartition(4).write.parquet(folder)
    return with_clashing_columns(spark.read.parquet(folder))


@pytest.fixture(scope="session")
def no_docs(spark):
    return documents(spark, [])
