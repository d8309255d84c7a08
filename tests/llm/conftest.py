"""Small tables for the corpus operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest

DOCUMENTS = "doc_id long, text string, lang string, check string, codes string, n_chars long"


@pytest.fixture
def documents(spark):
    """Builds documents from (doc_id, text) pairs, with further columns whose names operators use too."""
    def build(rows):
        return spark.createDataFrame([(i, t, None, "x", None, len(t) if t is not None else None) for i, t in rows], DOCUMENTS)
    return build
