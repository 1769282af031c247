"""Small tables for the training-data operators. All texts are made up for the tests."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def documents(spark):
    """Builds documents from (doc_id, text) pairs, with columns that clash with
    names the operators use for themselves."""
    def build(rows):
        return spark.createDataFrame(
            [(i, text, "en", f"site{n % 4}", len(text or ""), "own", -1) for n, (i, text) in enumerate(rows)],
            "doc_id long, text string, lang string, source string, n_chars long, score string, fp int")
    return build
