"""Versioned, file-based tables that a job can read and overwrite in the same run.

Spark's overwrite mode deletes a table before writing, so a job loses data if it fails midway or
reads the table it overwrites. Here every write goes to a new folder, and a small commit file then
lists the folders and files that make up the table::

    silver/write=000002-5f1c9a/country_key=Quenmarch/part-....parquet
    silver/_commits/0000000002.json

Readers use the latest commit, so they never see a partial write. Changes are copy-on-write: only
files with affected rows are rewritten. Nothing is deleted, and a table has one writer at a time.
"""

from __future__ import annotations

import itertools
import json
import logging
import math
import uuid
from collections import Counter
from collections.abc import Collection, Mapping, Sequence
from dataclasses import replace
from datetime import datetime
from functools import cached_property
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, greatest, lit, to_json, when
from pyspark.sql.types import DateType, StringType, StructField, StructType

from tierhouse.errors import (
    ConcurrentWriteError,
    EmptyDataError,
    JobError,
    LateRunError,
    MissingTableError,
)
from tierhouse.operators.changes import Change, Transform
from tierhouse.operators.history import END, START, is_open, is_open_or_changed_since
from tierhouse.runtime import (
    PARTITION_DISCOVERY_THRESHOLD_KEY,
    SMALL_FILE_BYTES,
    create_report_df,
    tuned,
)
from tierhouse.sources.commits import Commit, Progress, Run, iter_path_prefixes
from tierhouse.sources.files import Folder
from tierhouse.sources.partitions import (
    encode_partition_value,
    decode_partition_value,
    collect_long_values,
)

logger = logging.getLogger(__name__)

# Spark's default JSON timestamp format only has millisecond precision.
JSON_WRITE_OPTIONS = {"timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"}

# Number of versions between small-file compactions of an incrementally written table.
VERSIONS_PER_FOLD = 16


def extend_schema(schema: StructType, columns_ddl: str) -> StructType:
    """Return a copy of the schema with the columns in ``columns_ddl`` appended."""
    return StructType([*schema, *StructType.fromDDL(columns_ddl)])


class Table:
    """A table with a declared schema, optionally partitioned by one string column.

    Every write accepts these options and returns its commit:

    ``progress``
        makes the write idempotent: it is skipped if the table already covers that progress.
    ``runs``
        the scheduled runs that the write applies, recorded in the commit.
    ``based_on``
        the commit that the rows were computed from. The write is rejected if there is a newer one.
    ``counts``
        named conditions whose matching rows are counted during the write and stored in the commit
        alongside the ``rows`` count. They may reference columns that the table does not store.
    ``allow_empty``
        set to false to reject an empty write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        partition_by: str | None = None,
        file_format: str = "parquet",
    ) -> None:
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema.toNullable()
        self.partition_by = partition_by
        self.file_format = file_format
        self._folder = Folder(spark, self.path)

    def latest(self) -> Commit:
        """Find the latest commit by exponential search, which relies on contiguous versions."""
        version, step = 0, 1
        while self._folder.has(_get_commit_path(version + step)):
            version, step = version + step, 2 * step
        while step := step // 2:
            version += step * self._folder.has(_get_commit_path(version + step))
        return self.commit(version)

    def commit(self, version: int) -> Commit:
        if not version:
            return Commit()
        return Commit.from_json(self._folder.read_text(_get_commit_path(version)))

    def exists(self) -> bool:
        return self._folder.has(_get_commit_path(1))

    def size(self) -> int:
        """Return the row count, using commit metadata when available to avoid a scan."""
        commit = self.latest()
        return self.read(commit).count() if commit.size is None else commit.size

    def is_due(self, run: Run, commit: Commit) -> bool:
        """Return whether a run is pending. Raises if later runs were applied ahead of it."""
        if commit.applied(run):
            logger.warning("%s has had %s; skipping it", self.path, run)
            return False
        if later_runs := commit.runs_after(run):
            raise LateRunError(
                f"{self.path} never had {run}, but already has {later_runs[-1]}"
            )
        return True

    def read(self, commit: Commit | None = None) -> DataFrame:
        """Read a committed snapshot. Filters on the partition column prune partitions.

        Later writes do not affect the returned DataFrame.
        """
        return self._read(commit or self.latest())

    def read_or_empty(self) -> DataFrame:
        return self._read_or_empty(self.latest())

    def read_appended(self, since: Commit) -> DataFrame:
        """Read the rows appended after a commit. Raises if any of its files has been rewritten."""
        commit = self.latest()
        if since.adopted or not {*since.folders} <= {*commit.folders}:
            raise JobError(
                f"{self.path} has not only grown since version {since.version}"
            )
        return self._read(
            replace(commit, folders=sorted({*commit.folders} - {*since.folders}))
        )

    def read_partition(self, value: str | None) -> DataFrame:
        """Read the rows with exactly this partition value."""
        return self.read().filter(self._has_value(value))

    def adopt(self, data_path: str) -> Commit:
        """Initialize the table from existing files, which are never copied or modified."""
        if self.exists():
            raise JobError(f"{self.path} already holds a table")
        return self._publish(Commit(version=1, adopted=data_path))

    def overwrite(self, rows: DataFrame, **options) -> Commit:
        """Replace all rows."""
        return self._commit(self.latest(), self._balanced(rows), [], **options)

    def reset(
        self,
        rows: DataFrame,
        progress: Progress | None = None,
        added_columns: str | None = None,
        **options,
    ) -> Commit:
        """Replace all rows and clear the recorded progress and runs to allow reprocessing."""
        base = Commit(self.latest().version, added_columns=added_columns)
        return self._commit(
            base, self._balanced(rows), [], progress=progress, **options
        )

    def restore(self, rows: DataFrame, time: datetime, **options) -> Commit:
        """Replace all rows with a snapshot as of ``time``, and drop later runs from the record."""
        base = self.latest()
        retained_runs = [run for run in base.runs if run.time <= time]
        base = replace(base, progress={}, runs=retained_runs, undone=())
        return self._commit(base, self._balanced(rows), [], **options)

    def revert(self, target: Commit) -> Commit:
        """Roll back to the files of an earlier commit, marking later runs as ``undone``."""
        self.require_revertible(target)
        base = self.latest()
        undone = sorted({*base.runs, *base.undone} - {*target.runs})
        return self._publish(
            replace(target, version=base.version + 1, undone=tuple(undone))
        )

    def require_revertible(self, target: Commit) -> None:
        """Raise unless the target commit's files still exist and writer progress is unchanged."""
        if not all(map(self._folder.has, target.folders)):
            raise JobError(f"Version {target.version} of {self.path} has expired")
        if self.latest().progress != target.progress:
            raise JobError(f"{self.path} holds later writes that cannot be made again")

    def append(self, rows: DataFrame, **options) -> Commit:
        """Append rows to the table."""
        return self.merge(Change(rows), **options)

    def merge(
        self,
        change: Change,
        added_columns: str | None = None,
        settled: Collection[str] = (),
        **options,
    ) -> Commit:
        """Apply a change, optionally extending the schema with ``added_columns``, given as DDL.

        Unchanged rows that share a file with an affected row are copied without a shuffle. The
        ``settled`` folders are known to contain no affected rows and are not scanned. Rewritten
        rows outside them are rebalanced with the new rows, so small files do not accumulate.
        """
        base = self.latest()
        base = replace(base, added_columns=added_columns or base.added_columns)
        if not base.folders:
            rows = self._balanced(change.applied_to(self._read_or_empty(base)))
            return self._commit(base, rows, [], **options)

        inserts = change.added.withColumn("_added", lit(True))
        rows = self._balanced(inserts)
        search_scope = self._editable(base.outside(settled))
        touched_files = (
            self._files_with(change.affected, search_scope) if change.affected else []
        )
        if touched_files:
            updated = change.edit(self._read(replace(base, folders=touched_files)))
            if change.in_place and not settled:
                rows = rows.unionByName(
                    updated.withColumns(self._layout), allowMissingColumns=True
                )
            else:
                rows = self._balanced(
                    inserts.unionByName(updated, allowMissingColumns=True)
                )
        return self._commit(base, rows, self._without(base, touched_files), **options)

    def replace_partition(
        self, rows: DataFrame, value: str | None, **options
    ) -> Commit:
        """Overwrite one partition, leaving the files of all other partitions in place.

        Writer progress is cleared because the partitions no longer reflect the same state.
        """
        in_partition = self._has_value(value)
        return self._rewrite(
            replace(self.latest(), progress={}),
            lambda existing: existing.filter(in_partition),
            lambda existing: existing.filter(~in_partition).unionByName(
                rows.filter(in_partition)
            ),
            **options,
        )

    def rewrite(
        self, find_affected: Transform, transform: Transform, **options
    ) -> Commit:
        """Apply ``transform`` to all rows of the files in which ``find_affected`` matches a row."""
        return self._rewrite(self.latest(), find_affected, transform, **options)

    def set_apart(
        self, filter_mutable: Transform, filter_stable: Transform
    ) -> Sequence[str]:
        """Move rows that upcoming merges may modify into separate files, without changing data.

        ``filter_stable`` must be the exact complement of ``filter_mutable``. Returns the folders
        that those merges can pass as ``settled``.
        """
        source = base = self.latest()
        retained_paths = []
        if base.folders:
            if not (
                touched_files := self._files_with(filter_mutable, self._editable(base))
            ):
                return base.folders
            source = replace(base, folders=touched_files)
            retained_paths = self._without(base, touched_files)
        rows = self._read(source)
        folder = _new_write_folder_name(base.version + 1)
        metrics = self._write_files(
            self._balanced(filter_stable(rows)), f"{self.path}/{folder}", base, {}
        )
        if not retained_paths:
            long_values = dict(json.loads(metrics.get("_long", "[]")))
            base = replace(base, size=metrics["rows"], long_values=long_values)
        mutable_rows = self._balanced(filter_mutable(rows)).withColumn(
            "_added", lit(not retained_paths)
        )
        stable_paths = [*retained_paths, folder] if metrics["rows"] else retained_paths
        self._commit(base, mutable_rows, stable_paths)
        return stable_paths

    def fold(self) -> Commit:
        """Compact small files in each partition that has more than one, without changing data."""
        base = self.latest()
        if not base.folders:
            return base
        is_small = col("_file.file_size") < SMALL_FILE_BYTES.of(self.spark)
        small_files = self._files_with(lambda rows: rows.filter(is_small), base)
        file_counts = Counter(map(_get_file_partition, small_files))
        if not (
            touched_files := [
                file
                for file in small_files
                if file_counts[_get_file_partition(file)] > 1
            ]
        ):
            return base
        rows = self._balanced(
            self._scan(replace(base, folders=touched_files)).drop("_file")
        )
        if not self._layout:
            rows = rows.coalesce(math.ceil(len(touched_files) / VERSIONS_PER_FOLD))
        rows = rows.withColumn("_added", lit(False))
        return self._commit(base, rows, self._without(base, touched_files))

    def files(self, commit: Commit) -> list[str]:
        """List a commit's data files under the table root, as relative paths."""
        return (
            list(map(self._relative, self._scan(commit).inputFiles()))
            if commit.folders
            else []
        )

    def unused_folders(self, since: datetime | None = None) -> list[str]:
        """List superseded and uncommitted writes, optionally only those unused since a UTC time."""
        commits = [self.latest()]
        while (
            since and commits[-1].version and self._committed_at(commits[-1]) >= since
        ):
            commits.append(self.commit(commits[-1].version - 1))
        used = {folder.split("/")[0] for commit in commits for folder in commit.folders}
        unused = (name for name in self._folder.matches("write=*") if name not in used)
        expired = (
            name
            for name in unused
            if not since or self._folder.modified_at(name) < since
        )
        return [f"{self.path}/{name}" for name in expired]

    @property
    def _key_column(self) -> str:
        return f"{self.partition_by}_key"

    @cached_property
    def _layout(self) -> dict[str, Column]:
        """The physical partition columns within a write folder, outermost first."""
        return (
            {self._key_column: encode_partition_value(self.partition_by)}
            if self.partition_by
            else {}
        )

    @cached_property
    def _day_columns(self) -> dict[str, Column]:
        """Hidden date columns stored for data skipping, which Spark cannot do on TIMESTAMP_NTZ."""
        return {}

    def _editable(self, commit: Commit) -> Commit:
        """Return the part of a commit that a merge may modify."""
        return commit

    def _has_value(self, value: str | None) -> Column:
        return col(self.partition_by).eqNullSafe(value)

    def _committed_at(self, commit: Commit) -> datetime:
        return self._folder.modified_at(_get_commit_path(commit.version))

    def _schema_of(self, commit: Commit) -> StructType:
        added_columns = commit.added_columns
        return (
            extend_schema(self.schema, added_columns) if added_columns else self.schema
        )

    def _stored_schema(self, commit: Commit, *partition_columns: str) -> StructType:
        date_fields = (StructField(name, DateType()) for name in self._day_columns)
        partition_fields = (
            StructField(name, StringType()) for name in partition_columns
        )
        return StructType([*self._schema_of(commit), *date_fields, *partition_fields])

    def _scan(self, commit: Commit) -> DataFrame:
        """Read a commit, including its hidden date columns, partition columns and ``_file``."""
        if not commit.version:
            raise MissingTableError(f"No table has been written to {self.path}")
        reader = self.spark.read.format(self.file_format)
        if commit.adopted:
            rows = reader.schema(self._schema_of(commit)).load(commit.adopted)
            return rows.withColumns({**self._day_columns, **self._layout})
        derived = {"_file": col("_metadata")}
        if self.partition_by:
            derived[self.partition_by] = decode_partition_value(
                self._key_column, commit.long_values
            )
        with tuned(self.spark, PARTITION_DISCOVERY_THRESHOLD_KEY):
            return (
                reader.schema(self._stored_schema(commit, "write", *self._layout))
                .options(basePath=self.path, mode="FAILFAST")
                .load([f"{self.path}/{folder}" for folder in commit.folders])
                .withColumns(derived)
            )

    def _read(self, commit: Commit, folders: Column | None = None) -> DataFrame:
        """Read a commit, with an optional predicate on hidden date and partition columns."""
        rows = (
            self._scan(commit)
            if folders is None
            else self._scan(commit).filter(folders)
        )
        return rows.drop("_file", "write", *self._day_columns, *self._layout)

    def _read_or_empty(self, commit: Commit) -> DataFrame:
        if commit.version:
            return self._read(commit)
        return create_report_df(self.spark, [], self._schema_of(commit))

    def _relative(self, file_uri: str) -> str:
        return unquote("/".join(file_uri.split("/")[-len(self._layout) - 2 :]))

    def _files_with(self, row_filter: Transform, commit: Commit) -> list[str]:
        """List files with matching rows. Collects no more paths than Spark lists for the scan."""
        matches = (
            row_filter(self._scan(commit))
            .select("_file.file_path")
            .distinct()
            .collect()
        )
        return sorted(self._relative(uri) for uri, in matches)

    def _without(self, commit: Commit, files: Collection[str]) -> Sequence[str]:
        """Return the fewest paths that cover all of a commit's files except ``files``."""
        if not files:
            return commit.folders
        committed = set(commit.folders)
        touched = {path for file in files for path in iter_path_prefixes(file)}

        def find_untouched_prefix(file: str) -> str | None:
            paths = itertools.dropwhile(
                lambda path: path not in committed, iter_path_prefixes(file)
            )
            return next((path for path in paths if path not in touched), None)

        candidate_files = self.files(
            replace(commit, folders=sorted(committed & touched))
        )
        return sorted(
            {*(committed - touched), *map(find_untouched_prefix, candidate_files)}
            - {None}
        )

    def _balanced(self, rows: DataFrame) -> DataFrame:
        """Add partition columns and rebalance to split large partitions and coalesce small ones."""
        if not self._layout:
            return rows
        missing = {
            name: expr
            for name, expr in self._layout.items()
            if name not in rows.columns
        }
        return rows.withColumns(missing).hint("rebalance", *self._layout)

    def _rewrite(
        self, base: Commit, find_affected: Transform, transform: Transform, **options
    ) -> Commit:
        if not base.folders:
            rows = self._balanced(transform(self._read_or_empty(base)))
            return self._commit(base, rows, [], **options)
        touched_files = self._files_with(find_affected, base)
        rows = self._balanced(
            transform(self._read(replace(base, folders=touched_files)))
        )
        return self._commit(base, rows, self._without(base, touched_files), **options)

    def _commit(
        self,
        base: Commit,
        rows: DataFrame,
        kept: Sequence[str],
        progress: Progress | None = None,
        runs: Sequence[Run] = (),
        counts: Mapping[str, Column] | None = None,
        allow_empty: bool = True,
        based_on: Commit | None = None,
    ) -> Commit:
        """Write rows and commit them with the ``kept`` paths. ``_added`` flags inserted rows."""
        if progress and base.covers(progress):
            logger.info("%s already covers %s", self.path, progress)
            return base
        if based_on and based_on.version != base.version:
            raise ConcurrentWriteError(f"{self.path} has changed since it was read")
        version = base.version + 1
        folder = _new_write_folder_name(version)
        metrics = self._write_files(rows, f"{self.path}/{folder}", base, counts or {})
        insert_count = metrics.pop("_added", None)
        long_values = json.loads(metrics.pop("_long", "[]"))
        if not (allow_empty or metrics["rows"]):
            raise EmptyDataError(f"Refusing to write an empty result to {self.path}")

        row_count = metrics["rows"]
        if kept:
            row_count = (
                None if None in (base.size, insert_count) else base.size + insert_count
            )
        run_counts = metrics if len(runs) == 1 else {}
        new_progress = {progress.writer: progress.position} if progress else {}
        commit = Commit(
            version,
            (*kept, folder),
            progress={**base.progress, **new_progress},
            counts=metrics,
            size=row_count,
            long_values={**(base.long_values if kept else {}), **dict(long_values)},
            added_columns=base.added_columns,
            runs=(
                *base.runs,
                *(replace(run, version=version, counts=run_counts) for run in runs),
            ),
            undone=tuple(run for run in base.undone if run not in runs),
        )
        self._publish(commit)
        if kept and version % VERSIONS_PER_FOLD == 0:
            self.fold()
        return commit

    def _write_files(
        self, rows: DataFrame, path: str, base: Commit, counts: Mapping[str, Column]
    ) -> dict:
        agg_exprs = {name: count_if(condition) for name, condition in counts.items()}
        if "_added" in rows.columns:
            agg_exprs["_added"] = count_if("_added")
        if self.partition_by:
            agg_exprs["_long"] = to_json(
                collect_long_values(self.partition_by, self._key_column)
            )
        observation = Observation()
        metrics = (expr.alias(name) for name, expr in agg_exprs.items())
        (
            rows.observe(observation, count("*").alias("rows"), *metrics)
            .withColumns(self._day_columns)
            .to(self._stored_schema(base, *self._layout))
            .write.format(self.file_format)
            .options(**(JSON_WRITE_OPTIONS if self.file_format == "json" else {}))
            .partitionBy(*self._layout)
            .save(path)
        )
        return observation.get

    def _publish(self, commit: Commit) -> Commit:
        if not self._folder.publish_text(
            _get_commit_path(commit.version), commit.to_json()
        ):
            raise ConcurrentWriteError(
                f"Version {commit.version} of {self.path} already exists"
            )
        logger.info(
            "Committed version %d of %s: %s", commit.version, self.path, commit.counts
        )
        return commit


class HistoryTable(Table):
    """An SCD Type 2 table that stores open and closed row versions in separate partitions.

    Merges read only open rows and corrections only recent ones, so their cost does not grow with
    the length of the history.
    """

    def read_open(self, commit: Commit | None = None) -> DataFrame:
        """Read the open (current) row versions."""
        return self._read(self._editable(commit or self.latest())).filter(is_open())

    def read_changed(self, since: datetime) -> DataFrame:
        """Read versions opened or closed on or after the day of ``since``, skipping older files."""
        return self._read(self.latest(), col("changed_on") >= since.date())

    def merge(
        self, change: Change, added_columns: str | None = None, **options
    ) -> Commit:
        """Apply a change to the open rows.

        Only adopted files mix open and closed rows; their closed rows pass through unchanged.
        """

        def update_open_rows(rows: DataFrame) -> DataFrame:
            updated = change.edit(rows.filter(is_open()))
            return updated.unionByName(
                rows.filter(~is_open()), allowMissingColumns=True
            )

        scoped_change = (
            replace(change, edit=update_open_rows) if self.latest().adopted else change
        )
        return super().merge(scoped_change, added_columns, **options)

    def revise(
        self, since: datetime, find_affected: Transform, transform: Transform, **options
    ) -> Commit:
        """Rewrite the row versions that are open, or that started or ended at or after ``since``.

        The closed ones are written to a separate partition, so the next revision does not have to
        rewrite older rows again.
        """
        in_scope = is_open_or_changed_since(since)
        is_recent = is_open() | (col("changed_on") >= since.date())
        validity = when(is_open(), "open").when(in_scope, "recent").otherwise("closed")

        def apply_revision(rows: DataFrame) -> DataFrame:
            versions = transform(rows.filter(in_scope)).unionByName(
                rows.filter(~in_scope)
            )
            return versions.withColumn("validity", validity)

        def find_affected_in_scope(rows: DataFrame) -> DataFrame:
            return find_affected(rows.filter(is_recent & in_scope))

        return self.rewrite(find_affected_in_scope, apply_revision, **options)

    def replace_partition(
        self, rows: DataFrame, value: str | None, **options
    ) -> Commit:
        raise JobError(
            "The versions of a key span partitions and cannot be replaced by partition"
        )

    def _editable(self, commit: Commit) -> Commit:
        # Exclude closed partitions up front so Spark does not have to list their files.
        candidates = (
            f"{folder}/validity=open" for folder in commit.folders if "/" not in folder
        )
        open_paths = [path for path in commit.folders if "/validity=open" in path]
        return replace(
            commit, folders=[*filter(self._folder.has, candidates), *open_paths]
        )

    @cached_property
    def _layout(self) -> dict[str, Column]:
        return {
            "validity": when(is_open(), "open").otherwise("closed"),
            **super()._layout,
        }

    @cached_property
    def _day_columns(self) -> dict[str, Column]:
        return {"changed_on": greatest(START, END).cast("date")}


def _new_write_folder_name(version: int) -> str:
    return f"write={version:06d}-{uuid.uuid4().hex[:12]}"


def _get_commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"


def _get_file_partition(file: str) -> tuple[str, ...]:
    return tuple(file.split("/")[1:-1])
