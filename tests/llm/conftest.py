"""Small document tables for the text operators."""

from __future__ import annotations

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def documents(spark):
    """Make a ``documents`` table from ``{doc_id: text}``."""
    def make(texts, lang=None):
        rows = [(i, t, (lang or {}).get(i), "s", len(t or "")) for i, t in texts.items()]
        return spark.createDataFrame(rows, DOCS)

    return make
