"""Readers for a folder of source tables in Parquet or CSV format."""

from __future__ import annotations

import hashlib
import threading
from collections.abc import Iterable, Sequence
from functools import cache, partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from creditloom import __version__
from creditloom.functions.names import quoted
from creditloom.operators.columns import cast_to_string, columns_of_type
from creditloom.session import run_together
from creditloom.sources.csv_files import read_csv
from creditloom.sources.schemas import (
    COLUMN_TYPES,
    SOURCE_TABLES,
    SPLIT,
    TARGET,
    TEST,
    TRAIN,
)
from creditloom.storage import files
from creditloom.storage.handover import publish
from creditloom.storage.workspace import materialize


def standardize(df: DataFrame) -> DataFrame:
    """Lowercase column names and replace NaN with null in a batch or streaming DataFrame, as all jobs expect."""
    exprs = [
        f"nanvl({quoted(name)}, null)" if dtype in ("double", "float") else quoted(name)
        for name, dtype in df.dtypes
    ]
    return df.selectExpr(
        *[f"{expr} AS {quoted(name.lower())}" for expr, name in zip(exprs, df.columns)]
    )


class SourceTables:
    """The tables in a folder. ``tables["bureau"]`` reads ``bureau.parquet`` or else ``bureau.csv``.

    Either may be a file or a folder, and its name may be in any case.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._entries = {
            entry.lower(): entry for entry in files.child_names(spark, self.folder)
        }
        self._footprint = cache(partial(files.footprint, spark))
        self._opened: dict[str, DataFrame] = {}
        self._locks: dict[str, threading.Lock] = {}

    def path(self, name: str) -> str:
        """Resolve a table's path, preferring Parquet over CSV."""
        for candidate in (f"{name}.parquet", f"{name}.csv"):
            if candidate in self._entries:
                return f"{self.folder}/{self._entries[candidate]}"
        raise FileNotFoundError(
            f"{self.folder} holds neither {name}.parquet nor {name}.csv"
        )

    def scan(self, name: str) -> DataFrame:
        """Read a table directly from its source files."""
        path = self.path(name)
        if path.lower().endswith(".csv"):
            return standardize(read_csv(self.spark, path, COLUMN_TYPES.get(name)))
        return standardize(self.spark.read.parquet(path))

    def __getitem__(self, name: str) -> DataFrame:
        """Return a table for repeated use. CSV is parsed once and materialized to a scratch table."""
        with self._locks.setdefault(name, threading.Lock()):
            if name not in self._opened:
                df = self.scan(name)
                self._opened[name] = (
                    materialize(df) if self.path(name).lower().endswith(".csv") else df
                )
            return self._opened[name]

    def several(self, names: Sequence[str]) -> dict[str, DataFrame]:
        """Load the given tables concurrently and return them keyed by name."""
        return dict(
            zip(
                names,
                run_together(
                    self.spark, [partial(self.__getitem__, name) for name in names]
                ),
            )
        )

    def applications(self, splits: Sequence[str] = (TRAIN, TEST)) -> DataFrame:
        """Union the applications of the given splits, adding a ``split`` column and dropping the label."""
        dfs = [
            df.drop(TARGET)
            for df in self.several(
                [f"application_{split}" for split in splits]
            ).values()
        ]
        string_columns = {name for df in dfs for name in columns_of_type(df, "text")}
        aligned_dfs = [
            cast_to_string(
                df, string_columns.intersection(columns_of_type(df, "numeric"))
            ).select(lit(split).alias(SPLIT), "*")
            for split, df in zip(splits, dfs)
        ]
        return reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), aligned_dfs
        )

    def fingerprint(self, names: Iterable[str], settings: object = None) -> str:
        """Return a short hash of the tables' file metadata, ``settings`` and library version, for change detection."""
        metadata = [
            (self.path(name), self._footprint(self.path(name))) for name in names
        ]
        return hashlib.sha256(
            repr((__version__, metadata, settings)).encode()
        ).hexdigest()[:16]


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one source table."""
    return SourceTables(spark, folder)[name]


def ingest(
    sources: SourceTables, out_dir: str, names: Sequence[str] = SOURCE_TABLES
) -> SourceTables:
    """Convert source tables to typed Parquet so that downstream jobs do not have to parse CSV.

    Each table is published only once fully written, replacing any output from a previous or interrupted run.
    """

    def convert_to_parquet(name: str) -> None:
        with publish(sources.spark, f"{out_dir}/{name}.parquet") as staging_path:
            sources.scan(name).write.parquet(staging_path)

    run_together(sources.spark, [partial(convert_to_parquet, name) for name in names])
    return SourceTables(sources.spark, out_dir)
