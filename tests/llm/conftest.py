"""Small tables that the corpus tests build themselves."""

import pytest

from cleanframe.llm.shipping import ship_library

DOCUMENTS = "doc_id bigint, text string, lang string, source string, n_chars bigint"


@pytest.fixture(scope="session", autouse=True)
def shipped(spark):
    ship_library(spark)


@pytest.fixture
def documents(spark):
    """Build a documents table from texts, or from tuples of text, lang and source."""
    def build(*rows, ids=None):
        full = [(r if isinstance(r, tuple) else (r, None, None)) for r in rows]
        return spark.createDataFrame(
            [(i, t, lang, source, None if t is None else len(t))
             for i, (t, lang, source) in zip(ids or range(len(full)), full)], DOCUMENTS)
    return build
