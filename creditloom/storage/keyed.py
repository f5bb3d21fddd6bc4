"""A stored table with one row per key, where upsert cost scales with the number of affected rows."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, max_by, pmod, struct, xxhash64
from pyspark.sql.types import StructType

from creditloom.functions.names import quoted
from creditloom.storage import files
from creditloom.storage.versioned import VersionedFolder

_BUCKET = "key_bucket"
_DELETED = "_deleted"
_CONTENTS = "_CONTENTS"


class KeyedTable(VersionedFolder):
    """A merge-on-read table, hash-bucketed by its first key column.

    An upsert adds a delta layer to each affected bucket, and reads merge the layers. Each bucket is compacted
    independently after ``compact_after`` upserts. Every version has a manifest listing the layers per bucket.
    The number of ``buckets`` defaults to one per core and is fixed by the first write.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: Sequence[str],
        compact_after: int = 16,
        buckets: int | None = None,
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.compact_after = compact_after
        self._new_buckets = buckets or spark.sparkContext.defaultParallelism

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``."""
        self._add_layer(rows, lit(False), [[] for _ in self._layers()])

    def upsert(self, rows: DataFrame, delete_where: Column | None = None) -> DataFrame:
        """Upsert ``rows`` (at most one per key), deleting the keys of rows that match ``delete_where``.

        The operation is atomic and idempotent. Returns the input rows as read back
        from storage.
        """
        is_deleted = (
            lit(False) if delete_where is None else delete_where.eqNullSafe(True)
        )
        bucket_layers = self._layers()
        new_folders = self._add_layer(rows, is_deleted, bucket_layers)
        if to_compact := {
            bucket
            for bucket, layers in enumerate(bucket_layers)
            if len(layers) > self.compact_after
        }:
            retained_layers = [
                [] if bucket in to_compact else layers
                for bucket, layers in enumerate(bucket_layers)
            ]
            self._add_layer(self._read_buckets(to_compact), lit(False), retained_layers)
        return self._scan(rows.schema, new_folders).drop(_DELETED)

    def read(self, around: DataFrame | None = None) -> DataFrame:
        """Read the current snapshot, optionally pruned to the buckets matching the first key column of ``around``."""
        num_buckets = len(self._layers())
        if around is None:
            return self._read_buckets(range(num_buckets))
        return self._read_buckets(
            row[0]
            for row in around.select(self._bucket(num_buckets)).distinct().collect()
        )

    def _bucket(self, buckets: int) -> Column:
        return pmod(xxhash64(col(quoted(self.keys[0])).cast("string")), lit(buckets))

    def _contents(self) -> dict:
        return json.loads(
            files.read_marker(self.spark, f"{self.current().path}/{_CONTENTS}")
        )

    def _layers(self) -> list[list[str]]:
        """Return each bucket's layer folders, relative to the table path, oldest first."""
        return (
            self._contents()["layers"]
            if self.exists()
            else [[] for _ in range(self._new_buckets)]
        )

    def _add_layer(
        self, rows: DataFrame, is_deleted: Column, bucket_layers: list[list[str]]
    ) -> list[str]:
        """Write a new version, append its folders to ``bucket_layers`` in place, and return those folders."""
        schema = (
            self._contents()["schema"]
            if any(bucket_layers)
            else rows.schema.jsonValue()
        )
        bucketed = rows.withColumns(
            {_DELETED: is_deleted, _BUCKET: self._bucket(len(bucket_layers))}
        )
        new_folders = []
        with self.new_version() as path:
            bucketed.hint("rebalance", col(_BUCKET)).write.partitionBy(_BUCKET).parquet(
                path
            )
            for name in files.child_names(self.spark, path):
                if name.startswith(f"{_BUCKET}="):
                    new_folders.append(f"{path.rpartition('/')[2]}/{name}")
                    bucket_layers[int(name.partition("=")[2])].append(new_folders[-1])
            files.create_marker(
                self.spark,
                f"{path}/{_CONTENTS}",
                json.dumps({"schema": schema, "layers": bucket_layers}),
            )
        return new_folders

    def _scan(self, schema: StructType, folders: Iterable[str]) -> DataFrame:
        reader = self.spark.read.schema(StructType([*schema]).add(_DELETED, "boolean"))
        return reader.parquet(*[f"{self.path}/{folder}" for folder in folders])

    def _read_buckets(self, buckets: Iterable[int]) -> DataFrame:
        manifest = self._contents()
        schema = StructType.fromJson(manifest["schema"])
        bucket_layers = [manifest["layers"][i] for i in buckets]
        rows = self._scan(schema, [layers[0] for layers in bucket_layers if layers])
        if delta_folders := [
            folder for layers in bucket_layers for folder in layers[1:]
        ]:
            changes = self._scan(schema, delta_folders)
            if any(len(layers) > 2 for layers in bucket_layers):
                latest_row = max_by(
                    struct("*"), changes.metadataColumn("_metadata")["file_path"]
                )
                changes = (
                    changes.groupBy(*self.keys)
                    .agg(latest_row.alias("row"))
                    .select("row.*")
                )
            rows = rows.join(
                changes.select(*self.keys), self.keys, "left_anti"
            ).unionByName(changes)
        return rows.where(~col(_DELETED)).select(*map(quoted, schema.names))
