"""Fault injection helpers that simulate job crashes and unreadable data files."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from unittest import mock

import pytest

from tests.builders import list_data_files


@contextmanager
def killed_after(owner: type, method: str) -> Iterator[None]:
    """Simulate a job crash by raising immediately after the first call to `method` completes."""
    original = getattr(owner, method)

    def call_then_raise(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("killed by the test")

    with mock.patch.object(owner, method, call_then_raise), pytest.raises(
        Exception, match="killed by the test"
    ):
        yield


@contextmanager
def unreadable(*folders: str) -> Iterator[None]:
    """Temporarily overwrite the data files in `folders` with zeros so that reading one fails the test."""
    original_contents = {
        path: path.read_bytes()
        for folder in folders
        for path in list_data_files(folder)
    }
    assert original_contents
    for path, content in original_contents.items():
        path.write_bytes(bytes(len(content)))
    yield
    for path, content in original_contents.items():
        path.write_bytes(content)
