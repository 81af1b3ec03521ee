import pytest

from tests.llm.corpus import make_docs_df


@pytest.fixture
def folder_of(spark, tmp_path_factory):
    """Return a factory that writes (doc_id, text, source) rows as the documents table in a new folder."""

    def write_corpus(rows) -> str:
        folder = tmp_path_factory.mktemp("corpus")
        make_docs_df(spark, rows).write.parquet(f"{folder}/documents.parquet")
        return str(folder)

    return write_corpus


@pytest.fixture
def with_small_partitions(spark, without_broadcasts):
    """Lower the AQE size thresholds so that skewed partitions of a few kilobytes are split."""
    config_keys = (
        "advisoryPartitionSizeInBytes",
        "skewJoin.skewedPartitionThresholdInBytes",
    )
    for key in config_keys:
        spark.conf.set(f"spark.sql.adaptive.{key}", "1k")
    yield
    for key in config_keys:
        spark.conf.unset(f"spark.sql.adaptive.{key}")
