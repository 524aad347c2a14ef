"""A table that also publishes its current rows to a fixed path, for plain Parquet readers.

Each release is fully written to a staging folder and then swapped in with two renames::

    reports/gold/release=000007/country_key=Quenmarch/part-....parquet
    reports/gold.releases/            previous and incomplete releases

The path therefore never exposes multiple releases or a partial one. It is empty between the two
renames; if the job fails there, the next commit repairs it. Requires atomic folder renames.
"""

from __future__ import annotations

import uuid

from tierhouse.errors import JobError
from tierhouse.sources.commits import Commit
from tierhouse.sources.files import Folder
from tierhouse.sources.tables import Table

_PATH_FILE = "_published_at"


class PublishedTable(Table):
    """A table that releases every commit, from any job, to its published path once that is set."""

    def published_path(self) -> str | None:
        return (
            self._folder.read_text(_PATH_FILE) if self._folder.has(_PATH_FILE) else None
        )

    def publish_at(self, path: str) -> None:
        """Permanently set the published path, which must be empty and outside the table."""
        path = path.rstrip("/")
        current_path = self.published_path()
        if current_path == path:
            return
        if current_path:
            raise JobError(f"{self.path} is already published at {current_path}")
        if f"{path}/".startswith(f"{self.path}/") or Folder(self.spark, path).matches(
            "*"
        ):
            raise JobError(f"{path} must be an empty folder outside {self.path}")
        self._folder.publish_text(_PATH_FILE, path)

    def _publish(self, commit: Commit) -> Commit:
        super()._publish(commit)
        if path := self.published_path():
            self._release(commit, path)
        return commit

    def _release(self, commit: Commit, path: str) -> None:
        target = Folder(self.spark, path)
        staging_path = f"{path}.releases/draft-{uuid.uuid4().hex}"
        self._write_files(self._balanced(self.read(commit)), staging_path, commit, {})
        for old_release in target.matches("release=*"):
            target.move(f"{path}/{old_release}", f"{path}.releases/{old_release}")
        target.move(staging_path, f"{path}/release={commit.version:06d}")
