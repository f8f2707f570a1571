import pytest


@pytest.fixture
def documents(spark):
    """Builds a small table of documents from ``(doc_id, text)`` pairs, with the columns a corpus has."""

    def build(rows):
        rows = [(i, t, "en", "made-up", None if t is None else len(t)) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return build
