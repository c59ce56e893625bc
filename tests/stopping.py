"""Fault injection helpers that fail a job after a table's files are staged but before they are committed."""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from itertools import count
from unittest.mock import patch

from seriescast.sources.folders import Folder


class Stopped(Exception):
    """Raised by a test to simulate a job failure."""


@contextmanager
def stop_before_move(source: str, after: int = 0) -> Iterator[None]:
    """Allow ``after`` renames of folders whose path matches the ``source`` regex, then fail the next one."""
    original_move = Folder.move_to
    move_counter = count()

    def move_or_fail(folder: Folder, target: Folder) -> None:
        if re.search(source, folder.path) and next(move_counter) == after:
            raise Stopped(folder.path)
        original_move(folder, target)

    with patch.object(Folder, "move_to", move_or_fail):
        yield


def fail_before_commit(table: str, after: int = 0) -> AbstractContextManager:
    """Allow ``after`` writes to the table, then fail the next one before it commits."""
    return stop_before_move(f"/_staging/{table}/[0-9a-f]+$", after)
