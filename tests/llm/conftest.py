import pytest

from landloom.llm import meetings


@pytest.fixture
def seated(spark, monkeypatch):
    """Return an accumulator counting set summaries and full sets sent to similarity join tiles."""
    row_count = spark.sparkContext.accumulator(0)

    def with_row_count(func):
        def wrapper(tile, *args):
            row_count.add(len(tile))
            return func(tile, *args)

        return wrapper

    for name in ("mark_candidates", "verify_candidates"):
        monkeypatch.setattr(meetings, name, with_row_count(getattr(meetings, name)))
    return row_count
