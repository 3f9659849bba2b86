"""Fault injection around a job's table commits."""

from contextlib import contextmanager

import pytest

from lanewise.sources.versioned import VersionedTable

_STOP_REASON = "stopped by the test"


@contextmanager
def stopped_at(table_name, *, after_commit):
    """Inject a failure just before or after a commit to the named table; expect the block to raise."""
    original_commit = VersionedTable.commit

    def failing_commit(table, *args, **kwargs):
        is_target = table.path.endswith(f"/{table_name}")
        if after_commit or not is_target:
            original_commit(table, *args, **kwargs)
        if is_target:
            raise RuntimeError(_STOP_REASON)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=_STOP_REASON
    ):
        patch.setattr(VersionedTable, "commit", failing_commit)
        yield
