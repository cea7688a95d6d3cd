from __future__ import annotations

import pytest


@pytest.fixture
def documents(spark):
    """A table of documents from texts; ids count from 0, and other columns are null."""
    return lambda *texts, source=None: spark.createDataFrame(
        [(i, text, "en", source, 7) for i, text in enumerate(texts)], "doc_id long, text string, lang string, source string, score long")
