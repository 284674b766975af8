"""BPE codec and edge-case document fixtures for the corpus tests."""

import pytest

from signalmill.llm.bpe import BytePairCodec
from signalmill.llm.jobs import BYTE_VOCABULARY, WORD_VOCABULARY, get_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS


@pytest.fixture(scope="session")
def byte_codec() -> BytePairCodec:
    return BytePairCodec(get_vocabulary_path(BYTE_VOCABULARY))


@pytest.fixture(scope="session")
def word_codec() -> BytePairCodec:
    return BytePairCodec(get_vocabulary_path(WORD_VOCABULARY))


@pytest.fixture
def odd_rows() -> list[tuple]:
    """Return the edge-case texts plus a duplicate row, a duplicate ID with different text, and a null ID."""
    return [
        *enumerate(EDGE_CASE_TEXTS),
        (4, "one"),
        (5, "another text under five"),
        (None, "no id here"),
    ]


@pytest.fixture
def odd_documents(table, odd_rows):
    """Return ``odd_rows`` with extra columns whose names collide with the operators' own columns or need quoting."""
    extra_columns = [
        "ids",
        "score",
        "KEPT",
        "version",
        "found",
        "words",
        "row",
        "rank",
        "removed",
        "_salt",
        "`a.b c`",
    ]
    schema = ", ".join(
        ["doc_id long", "text string", *(f"{name} string" for name in extra_columns)]
    )
    return table(schema, [(*row, *["extra"] * len(extra_columns)) for row in odd_rows])
