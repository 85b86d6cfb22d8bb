"""Fixtures for building small test corpora."""

import pytest

from tests.llm.corpora import CONFLICTING_COLUMN_NAMES, DOCUMENTS


@pytest.fixture(scope="session")
def documents(table):
    """Return a factory that builds a three-partition documents DataFrame from ``(doc_id, text)`` rows.

    The DataFrame has extra columns whose names collide with the operators' internal columns.
    """

    def build_documents(rows, lang=lambda doc_id: "en", source=lambda doc_id: None):
        schema = ", ".join(
            [DOCUMENTS, *(f"`{name}` STRING" for name in CONFLICTING_COLUMN_NAMES)]
        )
        full_rows = [
            (
                doc_id,
                text,
                lang(doc_id),
                source(doc_id),
                text and len(text) or 0,
                *CONFLICTING_COLUMN_NAMES,
            )
            for doc_id, text in rows
        ]
        return table(schema, full_rows).repartition(3)

    return build_documents
