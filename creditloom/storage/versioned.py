"""Versioned storage with atomic commits on plain Parquet.

Each write goes to a new numbered folder, and a commit marker is written last. Readers ignore folders
without the marker, so an interrupted write leaves the previous version intact. Nothing is renamed or
deleted, which also suits object stores. Each path supports only one writer at a time.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from creditloom.storage import files
from creditloom.storage.workspace import output_path

_COMMIT_MARKER = "_FINISHED"
_VERSION_NAME_PATTERN = re.compile(r"v(\d{8})(?:-(.+))?")


class Version(NamedTuple):
    """Metadata for a single write. ``tag`` is a writer-supplied label describing its contents."""

    number: int
    tag: str
    path: str


class VersionedFolder:
    """A folder whose current state is its latest committed version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self._listed: list[Version] = []

    def _claim(self, number: int) -> str:
        return f"{self.path}/_claims/{number}"

    def _attempts(self) -> list[Version]:
        """Return all versions, committed or not, oldest first.

        The cached listing is refreshed only if it is empty or another writer has claimed the next version number.
        """
        if not self._listed or files.exists(
            self.spark, self._claim(self._listed[-1].number + 1)
        ):
            matches = map(
                _VERSION_NAME_PATTERN.fullmatch,
                files.child_names(self.spark, self.path),
            )
            self._listed = [
                Version(int(m[1]), m[2] or "", f"{self.path}/{m[0]}")
                for m in matches
                if m
            ]
        return self._listed

    def versions(self) -> Iterator[Version]:
        """Iterate over the committed versions, newest first."""
        return (
            v
            for v in reversed(self._attempts())
            if files.exists(self.spark, f"{v.path}/{_COMMIT_MARKER}")
        )

    def find(self, tag: str) -> Version | None:
        """Return the latest committed version with ``tag``, if any, even if it is no longer current."""
        tagged = (v for v in reversed(self._attempts()) if v.tag == tag)
        return next(
            (
                v
                for v in tagged
                if files.exists(self.spark, f"{v.path}/{_COMMIT_MARKER}")
            ),
            None,
        )

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return any(self.versions())

    def current(self) -> Version:
        """Return the latest committed version."""
        for version in self.versions():
            return version
        raise FileNotFoundError(f"Nothing has been stored at {self.path}")

    def holds(self, tag: str) -> bool:
        """Return whether the latest committed version has the given tag."""
        latest = next(self.versions(), None)
        return latest is not None and latest.tag == tag

    @contextmanager
    def new_version(self, tag: str = "") -> Iterator[str]:
        """Yield the path for a new version, which is committed only if the block succeeds."""
        number = 1 + sum(latest.number for latest in self._attempts()[-1:])
        while files.exists(self.spark, self._claim(number)):
            number += 1
        files.create_marker(self.spark, self._claim(number))
        path = f"{self.path}/v{number:08d}" + (f"-{tag}" if tag else "")
        self._listed.append(Version(number, tag, path))
        yield path
        files.create_marker(self.spark, f"{path}/{_COMMIT_MARKER}")


class StoredTable(VersionedFolder):
    """A table that is fully overwritten on each write."""

    def replace(self, df: DataFrame, tag: str = "", **options: str) -> DataFrame:
        """Overwrite the table with ``df``, using the given Parquet writer options, and read it back."""
        with self.new_version(tag) as path:
            df.write.options(**options).parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def read(self) -> DataFrame:
        """Read the current version of the table."""
        return self.spark.read.parquet(self.current().path)


class AppendTable(VersionedFolder):
    """An append-only table for the micro-batches of a single stream."""

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Append a batch unless it was the last one committed, which is the only one a restarted stream replays."""
        tag = f"batch{batch_id}"
        if not self.holds(tag):
            with self.new_version(tag) as path:
                df.write.parquet(path)

    def read(self) -> DataFrame:
        """Read all committed batches."""
        paths = [version.path for version in self.versions()]
        if not paths:
            raise FileNotFoundError(f"Nothing has been stored at {self.path}")
        return self.spark.read.parquet(*paths)


def save_result(df: DataFrame, name: str, out_dir: str | None = None) -> DataFrame:
    """Save ``df`` as the table ``name`` in ``out_dir`` (by default a new shared folder) and read it back."""
    spark = df.sparkSession
    return StoredTable(spark, output_path(spark, out_dir, name)).replace(df)
