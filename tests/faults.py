"""Fault injection helpers for the recovery tests."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest

from feelift.sources.files import FileSystem


@contextmanager
def commits_fail(table: str, after_publishing: bool = False) -> Iterator[None]:
    """Inject a failure just before or after the table's next commit takes effect, and assert that the block raises."""
    original_publish = FileSystem.publish_text

    def publish_and_fail(fs: FileSystem, folder: str, name: str, text: str) -> None:
        should_fail = folder.endswith(f"/{table}/versions")
        if after_publishing or not should_fail:
            original_publish(fs, folder, name, text)
        if should_fail:
            raise OSError("made-up failure")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="made-up failure"
    ):
        patch.setattr(FileSystem, "publish_text", publish_and_fail)
        yield


def corrupt_other_partitions(folder: str, preserved_dates: Iterable) -> int:
    """Corrupt the Parquet files of all partitions except ``preserved_dates``, so that reading any of them fails."""
    preserved_partitions = set(map(str, preserved_dates))
    files = [
        path
        for path in Path(folder).rglob("write=*/*/*.parquet")
        if path.parent.name.split("=")[1] not in preserved_partitions
    ]
    for path in files:
        path.write_text("not Parquet")
    return len(files)
