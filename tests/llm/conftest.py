import pytest

# Beside the columns of documents: names that the operators use themselves.
SCHEMA = ("doc_id long, text string, source string, lang string, n_chars long, row string, n string, "
          "bucket string, text_key string")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents made up for the test: texts numbered from 0, or (doc_id, text, source) tuples."""
    def make(texts):
        rows = [t if isinstance(t, tuple) else (i, t, "site") for i, t in enumerate(texts)]
        return spark.createDataFrame(
            [(i, t, s, "en", len(t or ""), "r", "n", "b", "k") for i, t, s in rows], SCHEMA).repartition(3)
    return make
