"""Fault injection helpers that simulate a job crashing at a chosen point."""

from collections.abc import Iterator
from contextlib import contextmanager
from itertools import count
from unittest import mock

from meterhouse.sources.tables import Table


class Stopped(Exception):
    """Raised to simulate a process crash."""


@contextmanager
def stop_before_append(table_name: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` appends to the named table, then raise ``Stopped`` instead of appending."""
    original_append = Table.append
    append_counter = count()

    def append_or_fail(table: Table, df) -> None:
        if table.path.endswith(table_name) and next(append_counter) >= after:
            raise Stopped
        original_append(table, df)

    with mock.patch.object(Table, "append", append_or_fail):
        yield
