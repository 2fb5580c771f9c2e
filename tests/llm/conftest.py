import pytest


@pytest.fixture
def docs(spark):
    """Build a documents table from texts, with doc_ids from 0."""

    def build(texts, source=lambda i: f"s{i % 3}"):
        rows = [(i, t, "en", source(i), len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
