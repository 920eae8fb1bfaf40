"""Small document tables for the corpus operators, with odd rows in them."""

from __future__ import annotations

import pytest

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, file string"


@pytest.fixture(scope="session")
def documents(spark):
    """Build a documents table from (doc_id, text) pairs; the columns behind
    ``source`` have names that operators might use themselves."""

    def build(rows, partitions=3):
        full = [(doc_id, text, "en", "made-up", len(text or ""), "x", "y") for doc_id, text in rows]
        return spark.createDataFrame(full, DOCUMENT_SCHEMA).repartition(partitions)

    return build
