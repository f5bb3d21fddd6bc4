"""Row numbers, running totals and lagged values within groups of any size.

A standard window sorts each group in one task. Here the rows are range-partitioned into ordered
slices of similar size, windows run within each slice, and a small table of offsets propagates each
group's counts across slice boundaries.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    equal_null,
    inline,
    lag,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from creditloom.functions.names import ColumnOrName, alias_columns
from creditloom.storage.workspace import materialize

SLICE = "_slice"
SEQUENCE = "_sequence"
POSITION = "position"
GROUP_ROW_COUNT = "group_rows"

_ROW = "_row"


def repartition_by_slice(df: DataFrame, num_slices: int) -> DataFrame:
    """Repartition with ``SLICE`` as the partition ID. A window's hash partitioning gives some tasks several slices."""
    return df.repartitionById(num_slices, col(SLICE))


@dataclass(frozen=True)
class OrderedSlices:
    """Grouped rows ordered by ``SEQUENCE``, with ``SLICE`` non-decreasing in that order.

    There are ``count`` slices, and each group's rows are contiguous. Null keys form their own group.
    """

    rows: DataFrame
    keys: Sequence[str]
    count: int
    placed: bool = False

    @classmethod
    def in_order(
        cls, df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
    ) -> OrderedSlices:
        """Range-partition and sort by ``keys``, then ``order_by``.

        The result is materialized because Spark resamples the range boundaries on every evaluation.
        """
        sort_cols = [*keys, *order_by]
        sorted_df = df.repartitionByRange(*sort_cols).sortWithinPartitions(*sort_cols)
        index_cols = {
            SLICE: spark_partition_id(),
            SEQUENCE: monotonically_increasing_id(),
        }
        indexed = materialize(sorted_df.withColumns(index_cols))
        return cls(indexed, keys, count=max(1, len(indexed.inputFiles())))

    def again(self, scanned: DataFrame) -> OrderedSlices:
        """Wrap a ``scan`` result, after filtering or adding columns, so it can be rescanned without repartitioning."""
        return replace(self, rows=scanned, placed=True)

    def scan(self, sums: Sequence[str] = (), previous: Sequence[str] = ()) -> DataFrame:
        """Run a prefix scan over each group, adding a 1-based ``position`` and ``group_rows``.

        Each column ``c`` in ``sums`` must be non-null and produces the inclusive running total ``c_so_far``
        and the group total ``c_total``. Each column ``c`` in ``previous`` produces its lag, ``c_previous``.
        """
        sums = [_ROW, *sums]
        df = self.rows.drop(POSITION, GROUP_ROW_COUNT).withColumn(_ROW, lit(1))
        segment_window = Window.partitionBy(SLICE, *self.keys).orderBy(SEQUENCE)
        running_window = segment_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = segment_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        scanned = (
            df if self.placed else repartition_by_slice(df, self.count)
        ).withColumns(
            {
                **{f"{name}_so_far": F.sum(name).over(running_window) for name in sums},
                **{f"{name}_total": F.sum(name).over(full_window) for name in sums},
                **{
                    f"{name}_previous": lag(name).over(segment_window)
                    for name in previous
                },
            }
        )
        if self.count > 1:
            scanned = self._carry_over(
                scanned, self._carries(df, sums, previous), sums, previous
            )
        return scanned.withColumnsRenamed(
            {f"{_ROW}_so_far": POSITION, f"{_ROW}_total": GROUP_ROW_COUNT}
        ).drop(_ROW)

    def _carries(
        self, df: DataFrame, sums: Sequence[str], previous: Sequence[str]
    ) -> DataFrame:
        """Compute cross-slice offsets, group totals and lag values per segment (a group's rows in one slice).

        Only a slice's first and last groups can cross its boundaries, so there are at most two rows per slice.
        """
        segments = df.groupBy(SLICE, *self.keys).agg(
            F.min(SEQUENCE).alias(SEQUENCE),
            *alias_columns({f"_sum_{name}": F.sum(name) for name in sums}),
            *alias_columns(
                {f"_end_{name}": max_by(name, SEQUENCE) for name in previous}
            ),
        )
        if self.keys:
            summary = struct(
                *[name for name in segments.columns if name not in (SLICE, SEQUENCE)]
            )
            boundary_segments = array_distinct(
                array(min_by(summary, SEQUENCE), max_by(summary, SEQUENCE))
            )
            segments = (
                segments.groupBy(SLICE)
                .agg(boundary_segments.alias("pieces"))
                .select(SLICE, inline("pieces"))
            )

        group_window = Window.partitionBy(*self.keys).orderBy(SLICE)
        preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
        full_window = group_window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        return segments.select(
            *alias_columns({f"_of_{key}": key for key in (SLICE, *self.keys)}),
            *alias_columns(
                {
                    f"_before_{name}": F.sum(f"_sum_{name}").over(preceding_window)
                    for name in sums
                }
            ),
            *alias_columns(
                {
                    f"_whole_{name}": F.sum(f"_sum_{name}").over(full_window)
                    for name in sums
                }
            ),
            *alias_columns(
                {
                    f"_last_{name}": lag(f"_end_{name}").over(group_window)
                    for name in previous
                }
            ),
        )

    def _carry_over(
        self,
        scanned: DataFrame,
        offsets: DataFrame,
        sums: Sequence[str],
        previous: Sequence[str],
    ) -> DataFrame:
        conditions = [equal_null(key, f"_of_{key}") for key in (SLICE, *self.keys)]
        is_segment_start = col(f"{_ROW}_so_far") == 1
        adjusted = {}
        for name in sums:
            adjusted[f"{name}_so_far"] = col(f"{name}_so_far") + coalesce(
                f"_before_{name}", lit(0)
            )
            adjusted[f"{name}_total"] = coalesce(f"_whole_{name}", f"{name}_total")
        for name in previous:
            local_lag = col(f"{name}_previous")
            adjusted[f"{name}_previous"] = when(
                is_segment_start, col(f"_last_{name}")
            ).otherwise(local_lag)
        return (
            scanned.join(broadcast(offsets), conditions, "left")
            .withColumns(adjusted)
            .drop(*offsets.columns)
        )


def scan_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    sums: Sequence[str] = (),
    previous: Sequence[str] = (),
) -> DataFrame:
    """Add the columns from ``OrderedSlices.scan``. ``order_by`` should be unique within each group."""
    return (
        OrderedSlices.in_order(df, keys, order_by)
        .scan(sums, previous)
        .drop(SLICE, SEQUENCE)
    )


def add_group_position(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Add the row number within each group as ``position``, since tables have no inherent row order."""
    return scan_in_order(df, keys, order_by).drop(GROUP_ROW_COUNT)


def lag_diff(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    value: Column,
    output_col: str,
    default: float = 0,
) -> DataFrame:
    """Add ``position`` and the change in ``value`` from the previous row, or ``default`` if either is missing."""
    scanned = scan_in_order(
        df.withColumn("_value", value), keys, order_by, previous=["_value"]
    )
    diff = coalesce(col("_value") - col("_value_previous"), lit(default))
    return scanned.withColumn(output_col, diff).drop(
        GROUP_ROW_COUNT, "_value", "_value_previous"
    )


def top_k(df: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the first ``k`` rows with their ``position``. Each task emits only its local top ``k``."""
    return (
        df.orderBy(*order_by)
        .limit(k)
        .withColumn(POSITION, row_number().over(Window.orderBy(*order_by)))
    )
