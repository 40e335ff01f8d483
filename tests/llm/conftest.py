import pytest

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Build a documents table from texts, numbered from 0; a (doc_id, text) pair sets the id itself."""

    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t) for i, t in enumerate(texts)]
        return spark.createDataFrame([(i, t, None, "made up for the test", None) for i, t in rows], DOCS)

    return make
