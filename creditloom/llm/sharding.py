"""Shuffle records into shards of equal row counts with a two-pass external shuffle, using only the DataFrame API.

The first pass partitions the records by a seeded hash into buckets that fit in memory. The second applies
a Fisher-Yates shuffle to each bucket and writes it. Concatenating the buckets gives a uniformly random
permutation of all records, and each shard is a contiguous range of that permutation.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    isnotnull,
    lit,
    pmod,
    posexplode,
    shuffle,
    struct,
    to_json,
    when,
    xxhash64,
)

from creditloom.operators.ordering import POSITION, scan_in_order, add_group_position

# A task holds a few copies of its bucket in memory while shuffling it.
BUCKET_BYTES = 16 << 20
_RECORD_OVERHEAD = 128


def _assign_buckets(
    records: DataFrame,
    id_column: str,
    record_size: Column,
    num_shards: int,
    seed: int,
    bucket_bytes: int,
) -> tuple[DataFrame, int]:
    """Return the records packed into structs alongside their hash and bucket, and the number of buckets."""
    sizes_by_id = records.groupBy(col(id_column).alias("id")).agg(
        count("*").alias("rows"), F.sum(record_size).alias("bytes")
    )
    total_bytes_expr = F.sum(coalesce("bytes", lit(0)) + col("rows") * _RECORD_OVERHEAD)
    total_bytes, max_rows_per_id = sizes_by_id.agg(
        total_bytes_expr, F.max("rows")
    ).first()
    num_buckets = max(num_shards, math.ceil((total_bytes or 0) / bucket_bytes))

    packed = records.select(col(id_column).alias("id"), struct("*").alias("record"))
    if max_rows_per_id and max_rows_per_id > 1:
        packed = add_group_position(packed, ["id"], [xxhash64(to_json("record"))])
    else:
        packed = packed.withColumn(POSITION, lit(1).cast("long"))
    row_hash = xxhash64(lit(seed), "id", POSITION)
    bucket = pmod(row_hash, lit(num_buckets)).cast("int")
    return (
        packed.select(bucket.alias("bucket"), row_hash.alias("draw"), "record"),
        num_buckets,
    )


def _bucket_offsets(bucketed: DataFrame) -> DataFrame:
    """Return each bucket's global start offset (``first``) and the overall record count (``total``)."""
    running_counts = scan_in_order(
        bucketed.groupBy("bucket").count(), [], ["bucket"], sums=["count"]
    )
    start_offset = col("count_so_far") - col("count")
    return running_counts.select(
        "bucket", start_offset.alias("first"), col("count_total").alias("total")
    )


def shuffle_into_shards(
    records: DataFrame,
    id_column: str,
    record_size: Column,
    num_shards: int,
    seed: int = 0,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Assign each record a 0-based ``shard`` and a consecutive 0-based ``slot`` within that shard.

    Shard row counts differ by at most one. ``record_size`` is an estimate in bytes; null counts as 0. The order
    depends on the records, the seed and ``bucket_bytes``, not on the cluster or the input partitioning. Records
    with duplicate or null IDs are kept and shuffled normally. Existing ``shard`` and ``slot`` columns are replaced.
    """
    if num_shards < 1:
        raise ValueError("There must be at least one shard")
    bucketed, num_buckets = _assign_buckets(
        records.drop("shard", "slot"),
        id_column,
        record_size,
        num_shards,
        seed,
        bucket_bytes,
    )

    # The bucket count grows with the data, so offsets are shuffled with the records rather than broadcast.
    with_offsets = bucketed.unionByName(
        _bucket_offsets(bucketed), allowMissingColumns=True
    )
    by_bucket = with_offsets.repartitionById(num_buckets, col("bucket")).groupBy(
        "bucket"
    )

    # F.shuffle uses Fisher-Yates, seeded with the seed plus the partition index. One partition per
    # bucket and a sorted input array make the order deterministic across task retries.
    sorted_records = array_sort(
        collect_list(when(isnotnull("draw"), struct("draw", "record"))),
        lambda left, right: (left["draw"] > right["draw"]).cast("int")
        - (left["draw"] < right["draw"]).cast("int"),
    )
    aggregated = by_bucket.agg(
        sorted_records.alias("held"),
        *[F.max(name).alias(name) for name in ("first", "total")],
    )
    shuffled = aggregated.withColumn("held", shuffle("held", lit(seed)))
    exploded = shuffled.select(
        "first", "total", posexplode("held").alias("place", "drawn")
    )

    rank = col("first") + col("place")
    shard = call_function("div", rank * num_shards, col("total"))
    slot = rank - call_function(
        "div", shard * col("total") + num_shards - 1, lit(num_shards)
    )
    return exploded.select(
        "drawn.record.*", shard.cast("int").alias("shard"), slot.alias("slot")
    )


def write_shards(sharded: DataFrame, path: str) -> DataFrame:
    """Write ``shuffle_into_shards`` output to a new directory as Parquet partitioned by ``shard``, and read it back.

    Reading a shard's files in task number order yields its records in slot order.
    """
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )
    return sharded.sparkSession.read.schema(sharded.schema).parquet(path)
