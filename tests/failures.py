"""Fault injection for simulating a job failure between write and commit."""

from collections.abc import Iterator
from contextlib import contextmanager

import pytest

from chainmart.sources.tables import Table, Version


@contextmanager
def stop_before_publishing(table: Table, version: int) -> Iterator[None]:
    """Inject a failure after `version` is written but before it is committed, and assert that the block raises it."""
    original_publish = table.publish

    def failing_publish(draft: Version, **metadata) -> Version:
        if draft.number == version:
            raise OSError("power cut")
        return original_publish(draft, **metadata)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="power cut"
    ):
        patch.setattr(table, "publish", failing_publish)
        yield
