import pytest


@pytest.fixture
def documents(spark):
    """A function that makes a table of ``doc_id`` and ``text``, with two more columns."""
    def make(rows):
        return spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                     "doc_id long, text string, score string, n long")
    return make
