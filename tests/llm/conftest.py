import pytest
from pyspark.sql.functions import lit

from tests.llm.corpus import CONFLICTING_COLUMNS


@pytest.fixture(scope="session")
def cluttered(frame):
    """Like ``frame``, but adds columns whose names collide with those the operators use."""

    def create_df(schema, rows=()):
        df = frame(schema, rows)
        return df.withColumns(
            {c: lit("extra") for c in CONFLICTING_COLUMNS if c not in df.columns}
        )

    return create_df


@pytest.fixture(scope="session")
def documents(cluttered):
    """Return a factory that builds documents from ``texts`` (IDs from 0) and explicit ``rows``."""
    return lambda texts=(), rows=(): cluttered(
        "doc_id long, text string", [*enumerate(texts), *rows]
    )
