"""Shuffle patterns that several corpus operators share."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, pmod, spark_partition_id, struct, xxhash64

from creditloom.operators.joins import LookupTable
from creditloom.session import default_settings, shuffle_tasks
from creditloom.storage.workspace import materialize

MATERIALIZE_CONF = {
    # Shuffle files are not needed once the table is materialized, so free their disk space immediately.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}

_VALUES_PER_CHUNK = 1 << 15
_SALT = "_salt"


def stored(df: DataFrame) -> DataFrame:
    """Materialize a DataFrame as a scratch table in shared storage, so that it survives executor loss."""
    with default_settings(df.sparkSession, MATERIALIZE_CONF):
        return materialize(df)


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select and cast ``doc_id`` and ``text``, dropping other columns to avoid name collisions."""
    return docs.select(col("doc_id").cast("long"), col("text").cast("string"))


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Anti-join ``docs`` with ``excluded`` on ``doc_id``. Text is shuffled only if many ids are excluded."""
    excluded_ids = stored(excluded.select("doc_id").dropna().distinct())
    packed_docs = docs.select("doc_id", struct("*").alias("document"))
    return (
        LookupTable.of(excluded_ids, ["doc_id"])
        .join(packed_docs, how="left_anti")
        .select("document.*")
    )


def with_group_aggregates(
    df: DataFrame,
    key: str,
    salt_by: str,
    aggs: Mapping[str, tuple[Callable[[Column], Column], Column]],
) -> DataFrame:
    """Add per-group ``min``, ``max`` or ``sum`` aggregates to each row, dropping rows with a null ``key``.

    To handle skew, groups are salted by ``salt_by`` and pre-aggregated per salt. A task therefore holds only
    its share of a hot key's rows, plus one partial aggregate per salt.
    """
    salted = df.withColumn(
        _SALT, pmod(xxhash64(salt_by), lit(shuffle_tasks(df.sparkSession)))
    )
    partial_aggs = salted.groupBy(key, _SALT).agg(
        *[agg_fn(expr).alias(name) for name, (agg_fn, expr) in aggs.items()]
    )
    final_aggs = {
        name: agg_fn(col(name)).over(Window.partitionBy(key))
        for name, (agg_fn, _) in aggs.items()
    }
    return salted.join(partial_aggs.withColumns(final_aggs), [key, _SALT]).drop(_SALT)


def sum_over_rows(
    df: DataFrame,
    shape: tuple[int, ...],
    accumulate: Callable[[np.ndarray, pa.RecordBatch], None],
) -> np.ndarray:
    """Aggregate ``df`` into a fixed-size array, using ``accumulate(total, batch)`` to add each batch in place.

    Each task computes a partial sum. These are shuffled and reduced chunk by chunk, so the driver collects only
    one array regardless of the task count. If the session has at least twice as many shuffle tasks as the array
    has chunks, each chunk is first pre-aggregated in several buckets to limit the fan-in of any one task.
    """
    size = math.prod(shape)
    n_chunks = math.ceil(size / _VALUES_PER_CHUNK)
    n_tasks = shuffle_tasks(df.sparkSession)
    schema = "piece int, values binary"

    def to_record_batch(chunk_id: int, values: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch(
            {"piece": pa.array([chunk_id], pa.int32()), "values": [values.tobytes()]}
        )

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for batch in batches:
            accumulate(total, batch)
        chunks = np.split(
            total.ravel(), range(_VALUES_PER_CHUNK, size, _VALUES_PER_CHUNK)
        )
        yield from (
            to_record_batch(chunk_id, values)
            for chunk_id, values in enumerate(chunks)
            if values.any()
        )

    def sum_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk_id, values in zip(batch["piece"].to_pylist(), batch["values"]):
                totals[chunk_id] = totals.get(chunk_id, 0) + np.frombuffer(
                    values.as_buffer()
                )
        yield from (
            to_record_batch(chunk_id, values) for chunk_id, values in totals.items()
        )

    def merge_partial_sums(sums: DataFrame, n_buckets: int) -> DataFrame:
        keyed = sums.withColumn(
            "task", col("piece") * n_buckets + spark_partition_id() % n_buckets
        )
        return keyed.repartitionById(
            min(n_chunks * n_buckets, n_tasks), col("task")
        ).mapInArrow(sum_chunks, schema)

    partial_sums = df.mapInArrow(sum_partition, schema)
    if n_tasks >= 2 * n_chunks:
        partial_sums = merge_partial_sums(partial_sums, n_buckets=n_tasks // n_chunks)
    result = np.zeros(size)
    for chunk_id, values in merge_partial_sums(partial_sums, n_buckets=1).collect():
        result[chunk_id * _VALUES_PER_CHUNK : (chunk_id + 1) * _VALUES_PER_CHUNK] = (
            np.frombuffer(values)
        )
    return result.reshape(shape)
