"""Fault injection helpers for failing a job at a given step."""

import contextlib
from unittest import mock

import pytest

FAULT_MESSAGE = "stopped on purpose"


@contextlib.contextmanager
def stopped_at(owner, step, after=False):
    """Patch ``owner.step`` to raise and assert the block fails; ``after`` runs the step first."""
    original = getattr(owner, step)

    def raise_fault(*args, **kwargs):
        if after:
            original(*args, **kwargs)
        raise RuntimeError(FAULT_MESSAGE)

    with mock.patch.object(owner, step, raise_fault), pytest.raises(
        Exception, match=FAULT_MESSAGE
    ):
        yield


def data_files(directory):
    """Map each Parquet file under a directory to its modification time in nanoseconds."""
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}
