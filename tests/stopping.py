"""Fault injection that fails a job just before it commits a table write."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from barsignals.sources.table import Table


@contextmanager
def stopped_before_changing(table_name: str) -> Iterator[None]:
    """Inject a failure between writing and publishing the table's files, and assert that the block raises it."""
    original_publish = Table._publish

    def publish_or_fail(table: Table, version) -> None:
        if table.path.endswith(f"/{table_name}") and any(
            path.startswith("write=") for path in version.paths
        ):
            raise RuntimeError("stopped on purpose")
        original_publish(table, version)

    with pytest.MonkeyPatch.context() as monkeypatch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        monkeypatch.setattr(Table, "_publish", publish_or_fail)
        yield
