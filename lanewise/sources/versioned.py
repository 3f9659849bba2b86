"""Versioned output tables with atomic commits.

Each write goes to a new directory under the table path and is committed by creating an empty
marker file. An interrupted job therefore leaves the previous contents intact, and a job can read
the table it is overwriting. Concurrent writers are not supported.

Expired versions are deleted if the current process wrote them. Older ones are moved to
`_superseded`, which readers ignore, for the table owner to retain or delete.
"""

import re
import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce
from typing import Literal, NamedTuple
from urllib.parse import quote, unquote

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanewise.errors import InvalidInputError, MissingInputError
from lanewise.operators.joins import split_by_keys
from lanewise.operators.layout import fits_broadcast
from lanewise.sources import files
from lanewise.sources.scratch import materialize

WriteMode = Literal["replace", "append", "upsert"]

_MARKERS, _SET_ASIDE = "_commits", "_superseded"
_VERSION = re.compile(r"v\d{8}-[0-9a-f]{8}")
# Each pending upsert adds merge-on-read cost, so compact into one version after this many.
MAX_PENDING_UPSERTS = 16
# Compact this many same-tier appends at once, so the active commit count grows logarithmically.
APPENDS_PER_MERGE = 16

_written_by_this_process: set[str] = set()


class Commit(NamedTuple):
    """A committed write, which supersedes earlier commits numbered `since` or higher."""

    folder: str
    change: WriteMode
    tag: str
    number: int
    since: int


@dataclass(frozen=True)
class VersionedTable:
    """A Parquet table with atomic replace, append and upsert.

    A write may carry a `tag`, such as a load name or batch number. Each tag is committed at most
    once, atomically with its data, which makes tagged writes idempotent.

    `keeps` sets the retention policy: `current` retains only active versions, `previous` also
    retains the prior snapshot for in-flight readers, and `all` retains the full history. Only
    `all` guarantees that every tag remains tracked and readable.
    """

    spark: SparkSession
    path: str
    schema: StructType | None = None
    key: Sequence[str] = ()
    keeps: Literal["current", "previous", "all"] = "previous"

    def commits(self) -> list[Commit]:
        """Return the retained commits, oldest first."""
        markers = files.list_names(self.spark, files.join(self.path, _MARKERS))
        return [
            self._parse(marker) for marker in sorted(markers) if _VERSION.match(marker)
        ]

    def exists(self) -> bool:
        return bool(self.commits())

    def version(self) -> int:
        """Return the latest commit number, or 0 if there are no commits."""
        return max((commit.number for commit in self.commits()), default=0)

    def tags(self) -> list[str]:
        return [commit.tag for commit in self.commits() if commit.tag]

    def current(self, as_of: str | None = None) -> list[Commit]:
        """Return the commits active now, or immediately after the commit tagged `as_of`."""
        commits = self.commits()
        if as_of is not None:
            commits = commits[: [commit.tag for commit in commits].index(as_of) + 1]
        return _active_commits(commits)

    def read(self, as_of: str | None = None) -> DataFrame:
        """Return a snapshot of the table that does not reflect later writes."""
        commits = self.current(as_of)
        if not commits:
            raise MissingInputError(f"Nothing has been written to {self.path}")
        base_rows = self._scan(
            [commit for commit in commits if commit.change != "upsert"]
        )
        upserts = [commit for commit in commits if commit.change == "upsert"]
        return self._with_upserts(base_rows, upserts) if upserts else base_rows

    def written_as(self, tag: str) -> DataFrame:
        """Return only the rows written by the commit with this tag."""
        return self._scan([commit for commit in self.commits() if commit.tag == tag])

    def replace(self, rows: DataFrame, tag: str = "") -> None:
        self.commit(rows.write.parquet, "replace", tag)

    def append(self, rows: DataFrame, tag: str = "") -> None:
        """Append rows. If the table has a key, their keys must not already exist in it."""
        commits = self.current()
        to_compact = [] if self.keeps == "all" else _select_commits_to_compact(commits)
        if to_compact:
            rows = self._scan(to_compact).unionByName(rows)
        self.commit(
            rows.write.parquet,
            "append",
            tag,
            to_compact[0].since if to_compact else None,
        )

    def upsert(self, rows: DataFrame, tag: str = "") -> None:
        """Insert or replace rows by key, writing only the given rows unless compaction is due."""
        commits = self.current()
        if not commits:
            self.replace(rows, tag)
        elif (
            sum(commit.change == "upsert" for commit in commits) >= MAX_PENDING_UPSERTS
        ):
            self.replace(_apply_upsert(self.read(), rows, self.key), tag)
        else:
            self.commit(rows.write.parquet, "upsert", tag)

    def commit(
        self,
        write_fn: Callable[[str], None],
        mode: WriteMode,
        tag: str = "",
        since: int | None = None,
    ) -> None:
        """Write a new version directory with `write_fn` and commit it. No-op if the tag exists."""
        commits = self.commits()
        if tag and any(commit.tag == tag for commit in commits):
            return
        version = (
            f"v{commits[-1].number + 1 if commits else 1:08d}-{uuid.uuid4().hex[:8]}"
        )
        _written_by_this_process.add(files.join(self.path, version))
        write_fn(files.join(self.path, version))
        marker = (
            f"{version}.{mode}{f'-{since}' if since else ''}.tag={quote(tag, safe='')}"
        )
        files.create_marker(self.spark, files.join(self.path, _MARKERS, marker))

        new_commit = self._parse(marker)
        if self.keeps != "all" and new_commit.since < new_commit.number:
            previous = _active_commits(commits) if self.keeps == "previous" else []
            self._keep_only(
                {
                    commit.folder
                    for commit in previous + _active_commits([*commits, new_commit])
                }
            )

    def _parse(self, marker: str) -> Commit:
        version, mode_spec, tag = marker.split(".", 2)
        number, (mode, _, compacted_since) = int(version[1:9]), mode_spec.partition("-")
        since = 0 if mode == "replace" else int(compacted_since or number)
        tag = unquote(tag.removeprefix("tag="))
        return Commit(files.join(self.path, version), mode, tag, number, since)

    def _keep_only(self, retained_paths: set[str]) -> None:
        """Delete or archive versions not in `retained_paths`: markers first, then data files."""
        expired_paths = set()
        for folder in (files.join(self.path, _MARKERS), self.path):
            for name in sorted(files.list_names(self.spark, folder)):
                match = _VERSION.match(name)
                if (
                    not match
                    or (version_path := files.join(self.path, match[0]))
                    in retained_paths
                ):
                    continue
                if version_path in _written_by_this_process:
                    files.remove(self.spark, files.join(folder, name))
                else:
                    archive_path = files.join(self.path, _SET_ASIDE, name)
                    files.rename(self.spark, files.join(folder, name), archive_path)
                expired_paths.add(version_path)
        _written_by_this_process.difference_update(expired_paths)

    def _scan(self, commits: list[Commit]) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*(commit.folder for commit in commits))

    def _with_upserts(self, rows: DataFrame, upserts: list[Commit]) -> DataFrame:
        """Merge pending upserts into `rows`, with later commits taking precedence.

        If the upserts are too large to broadcast, duplicate keys are found from the key columns
        alone, so full rows are shuffled only for those keys.
        """
        if not self.key:
            raise InvalidInputError(
                f"{self.path} holds upserts and cannot be read without its key"
            )
        upsert_rows = self._scan(upserts)
        changes = upsert_rows.withColumn("_file", F.col("_metadata.file_path"))
        non_conflicting = []
        if not fits_broadcast(upsert_rows):
            keys = rows.select(*self.key).union(upsert_rows.select(*self.key))
            key_counts = keys.groupBy(*self.key).agg(F.count("*").alias("_versions"))
            duplicate_keys = materialize(
                key_counts.filter("_versions > 1").select(*self.key), "rival-keys"
            )
            rows, unchanged = split_by_keys(rows, duplicate_keys)
            changes, inserts = split_by_keys(changes, duplicate_keys)
            non_conflicting = [unchanged, inserts.drop("_file")]
        if len(upserts) > 1:
            recency_rank = F.row_number().over(
                Window.partitionBy(*self.key).orderBy(F.desc("_file"))
            )
            changes = changes.withColumn("_age", recency_rank).filter("_age = 1")
        merged = _apply_upsert(rows, changes.drop("_file", "_age"), self.key)
        return reduce(DataFrame.unionByName, non_conflicting, merged)


def publish(rows: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at `path` with `rows` and return the committed snapshot."""
    table = VersionedTable(rows.sparkSession, path, rows.schema, keeps="current")
    table.replace(rows)
    return table.read()


def _active_commits(commits: list[Commit]) -> list[Commit]:
    active = []
    for commit in commits:
        active = [
            *(earlier for earlier in active if earlier.number < commit.since),
            commit,
        ]
    return active


def _select_commits_to_compact(commits: list[Commit]) -> list[Commit]:
    """Return the trailing appends that, with one new append, fill one or more compaction tiers."""
    to_compact, writes_per_commit = [], 1
    while True:
        candidates = commits[: len(commits) - len(to_compact)][1 - APPENDS_PER_MERGE :]
        same_tier = [
            c
            for c in candidates
            if c.change == "append" and c.number - c.since + 1 == writes_per_commit
        ]
        if len(same_tier) < APPENDS_PER_MERGE - 1:
            return to_compact
        to_compact, writes_per_commit = (
            same_tier + to_compact,
            writes_per_commit * APPENDS_PER_MERGE,
        )


def _apply_upsert(rows: DataFrame, changes: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert `changes` into `rows`, replacing rows with a matching key and inserting the rest."""
    unchanged = rows.join(changes.select(*key), list(key), "left_anti")
    return unchanged.selectExpr(*rows.columns).unionByName(changes)
