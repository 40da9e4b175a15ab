import pytest


@pytest.fixture(scope="session")
def sample_documents(spark, sample_dir) -> list[tuple[int, str]]:
    return list(
        map(
            tuple,
            spark.read.parquet(f"{sample_dir}/documents.parquet")
            .select("doc_id", "text")
            .collect(),
        )
    )
