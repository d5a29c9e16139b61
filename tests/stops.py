"""Fault injection that simulates a job crashing between writing its data and committing it."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

from keyweave.sources.filesystem import Folder


class Stopped(Exception):
    """Raised to simulate the job being killed."""


@contextmanager
def stop_before_commit(number: int):
    """Fail the ``number``-th commit in the ``with`` block after its data is written but before it is published."""
    original_mark = Folder.mark
    commit_counter = count(1)

    def mark_or_fail(folder: Folder, name: str, text: str) -> None:
        if next(commit_counter) == number:
            raise Stopped
        original_mark(folder, name, text)

    with patch.object(Folder, "mark", mark_or_fail):
        yield
