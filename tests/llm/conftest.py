import pytest



@pytest.fixture
def documents(spark):
    """Build a documents table from texts; ids count up from 1, further columns are constant."""
    def build(texts):
        rows = [(i, t, "en", "web", len(t or "")) for i, t in enumerate(texts, start=1)]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    return build
