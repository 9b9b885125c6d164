"""Write-audit-publish: replace tables or partitions only after all new data is written and validated.

New data is staged inside the target directory. Writing a manifest of the paths to replace commits the
release, and the data is then moved into place. If a job fails before the commit, published data is
unchanged. If it fails afterwards, the next reader or writer completes the moves. Replaced data stays
under ``_releases`` for rollback until manually pruned. Each directory supports one writer at a time.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime
from posixpath import dirname

from pyspark.sql import SparkSession

from civiclake.sources import folders

RELEASES_DIR = "_releases"

_PENDING_RELEASE_FILE = f"{RELEASES_DIR}/pending.json"


@dataclass(frozen=True)
class Release:
    """A staging area for new data that mirrors the layout of the target directory."""

    staging: str
    # Relative paths to replace; a path with no staged data is removed. Defaults to all staged entries.
    parts: list[str] = field(default_factory=list)

    @property
    def replaced(self) -> str:
        """The backup directory that holds the replaced data once the release is published."""
        return f"{dirname(self.staging)}/replaced"


def _move(spark: SparkSession, source: str, target: str) -> None:
    folders.create(spark, dirname(target))
    folders.move(spark, source, target)


def finish_publishing(spark: SparkSession, folder: str) -> None:
    """Move a committed release into place, if one is pending or was interrupted."""
    if not folders.exists(spark, f"{folder}/{_PENDING_RELEASE_FILE}"):
        return
    manifest = folders.read_json(spark, f"{folder}/{_PENDING_RELEASE_FILE}")
    release_dir = f"{folder}/{RELEASES_DIR}/{manifest['name']}"
    for rel_path, was_staged in manifest["parts"].items():
        if was_staged and not folders.exists(spark, f"{release_dir}/new/{rel_path}"):
            continue
        if folders.exists(spark, f"{folder}/{rel_path}"):
            _move(spark, f"{folder}/{rel_path}", f"{release_dir}/replaced/{rel_path}")
        if was_staged:
            _move(spark, f"{release_dir}/new/{rel_path}", f"{folder}/{rel_path}")
    folders.move(
        spark, f"{folder}/{_PENDING_RELEASE_FILE}", f"{release_dir}/parts.json"
    )


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[Release]:
    """Yield a release to stage data in, and publish it if the block exits without an exception."""
    finish_publishing(spark, folder)
    release_name = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
    release_dir = f"{folder}/{RELEASES_DIR}/{release_name}"
    release = Release(f"{release_dir}/staging")
    folders.create_temp_dir(spark, release.staging)
    try:
        yield release
        rel_paths = release.parts or folders.list_entry_names(spark, release.staging)
        staged_by_path = {
            rel_path: folders.exists(spark, f"{release.staging}/{rel_path}")
            for rel_path in rel_paths
        }
        folders.move(spark, release.staging, f"{release_dir}/new")
    finally:
        folders.remove_temp_dir(spark, release.staging)
    folders.write_json(
        spark,
        f"{release_dir}/parts.json",
        {"name": release_name, "parts": staged_by_path},
    )
    folders.move(
        spark, f"{release_dir}/parts.json", f"{folder}/{_PENDING_RELEASE_FILE}"
    )
    finish_publishing(spark, folder)
