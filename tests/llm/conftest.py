import pytest

#: Invented texts: plain, repeated, short, blank and odd ones.
PROSE = "the cat of the house and the dog in the yard were seen by all of us on a day in may"


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from texts, with more columns whose names the operators use inside."""
    def make(texts, sources=None, first=0):
        rows = [(first + i, t, "en", sources[i] if sources else "a", len(t or ""), 1, "x", 2.0)
                for i, t in enumerate(texts)]
        return spark.createDataFrame(
            rows, "doc_id long, text string, lang string, source string, n_chars long, ids int, bands string, score double")
    return make
