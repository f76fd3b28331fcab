"""Fault injection that fails a job after a table's files are written but before they are committed."""

from contextlib import contextmanager

import pytest

from sensorlens.stores.table import Table


@contextmanager
def stopped_while_writing(table_suffix: str, nth: int = 1):
    """Fail the ``nth`` write to the table whose location ends with ``table_suffix`` and assert that the block raises."""
    original_write_files = Table._write_files
    writes = []

    def write_then_fail(table: Table, df):
        written_dirs = original_write_files(table, df)
        if table.location.endswith(table_suffix):
            writes.append(written_dirs)
            if len(writes) == nth:
                raise RuntimeError("stopped by the test")
        return written_dirs

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write_files", write_then_fail)
        yield
