"""Commit metadata for stored tables: data files, applied runs and writer progress."""

from __future__ import annotations

import itertools
import json
from collections.abc import Collection, Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime, timedelta

from tierhouse.errors import JobError

# Run sources. An API run sorts after a feed run with the same time.
FEED = "feed"
API = "api"


@dataclass(frozen=True)
class Progress:
    """The high-water mark of a writer whose input always arrives in order, such as a stream."""

    writer: str
    position: int

    @classmethod
    def of_run(cls, run_time: datetime, writer: str = "batch") -> Progress:
        """Convert a run time to a position in microseconds since the epoch."""
        return cls(
            writer, (run_time - datetime(1970, 1, 1)) // timedelta(microseconds=1)
        )


@dataclass(frozen=True)
class Run:
    """One scheduled run, identified by its time and source.

    ``settings`` hold what is needed to replay it. A table that applies the run adds the commit
    ``version`` and the ``counts`` of that write, unless other runs share the write.
    """

    time: datetime
    source: str = FEED
    settings: Mapping[str, int] = field(default_factory=dict, compare=False)
    version: int = field(default=0, compare=False)
    counts: Mapping[str, int] = field(default_factory=dict, compare=False)

    def __lt__(self, other: Run) -> bool:
        return (self.time, self.source == API) < (other.time, other.source == API)

    def __str__(self) -> str:
        return f"the {self.source} run of {self.time}"


@dataclass(frozen=True)
class Commit:
    """One version of a table. Version 0 represents a table that has never been written.

    ``folders`` are whole writes or parts of them, down to single files. ``counts`` describe the
    last write, and ``size`` is the total row count, if known. ``long_values`` are the partition
    values that cannot be encoded in a folder name. ``added_columns`` extend the declared schema.
    ``runs`` lists the applied runs in order; ``undone`` lists reverted runs awaiting replay.
    """

    version: int = 0
    folders: Sequence[str] = ()
    adopted: str | None = None
    progress: Mapping[str, int] = field(default_factory=dict)
    counts: Mapping[str, int] = field(default_factory=dict)
    size: int | None = None
    long_values: Mapping[str, str] = field(default_factory=dict)
    added_columns: str | None = None
    runs: Sequence[Run] = ()
    undone: Sequence[Run] = ()

    @classmethod
    def from_json(cls, text: str) -> Commit:
        values = json.loads(text)
        if "long_values" not in values:
            raise JobError(
                "This table has the folders of version 0.1; export it, and adopt that"
            )
        for name in ("runs", "undone"):
            values[name] = tuple(
                Run(**{**run, "time": datetime.fromisoformat(run["time"])})
                for run in values[name]
            )
        return cls(**{**values, "folders": tuple(values["folders"])})

    def to_json(self) -> str:
        return json.dumps(asdict(self), indent=1, default=datetime.isoformat)

    @property
    def holds_table(self) -> bool:
        """Whether the table exists: false before the first write or after reverting to then."""
        return bool(self.folders or self.adopted)

    def covers(self, progress: Progress) -> bool:
        """Return whether the writer has already committed this position or a later one."""
        committed_position = self.progress.get(progress.writer)
        return (
            committed_position is not None and committed_position >= progress.position
        )

    def stands_at(self, progress: Progress) -> bool:
        """Return whether this is the writer's last committed position."""
        return self.progress.get(progress.writer) == progress.position

    def applied(self, run: Run) -> Run | None:
        """Return the table's record of this run, or None if it has not been applied."""
        return next(
            (applied_run for applied_run in self.runs if applied_run == run), None
        )

    def runs_after(self, run: Run) -> list[Run]:
        return [applied_run for applied_run in self.runs if run < applied_run]

    def outside(self, excluded_folders: Collection[str]) -> Commit:
        """Return a copy of this commit without the given folders or any paths under them."""
        remaining = [
            path
            for path in self.folders
            if not any(
                prefix in excluded_folders for prefix in iter_path_prefixes(path)
            )
        ]
        return replace(self, folders=remaining)


def iter_path_prefixes(path: str) -> Iterator[str]:
    """Iterate over the parent folders of a path, outermost first, then the path itself."""
    return itertools.accumulate(path.split("/"), "{}/{}".format)
