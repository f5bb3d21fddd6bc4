"""A globally sorted index of the captures in multiple archives, built with an external k-way merge.

Each task sorts its partition into a run. The runs are range-partitioned so that each range fits in memory,
and the run segments in each range are merged with a loser tree. Range boundaries may split a URL's history,
so a skewed URL with many captures is spread across several tasks.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Sequence
from itertools import pairwise
from typing import TypeVar

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    equal_null,
    lit,
    monotonically_increasing_id,
    nullif,
    regexp_extract,
    regexp_replace,
    reverse,
    sort_array,
    spark_partition_id,
    split,
    struct,
    timestamp_seconds,
    when,
)

from creditloom.llm.arrays import run_start_mask
from creditloom.llm.distributed import stored
from creditloom.llm.url_filter import url_host, url_path
from creditloom.operators.ordering import (
    GROUP_ROW_COUNT,
    POSITION,
    SEQUENCE,
    SLICE,
    OrderedSlices,
)
from creditloom.session import shuffle_tasks

Entry = TypeVar("Entry")

CAPTURES_PER_RANGE = 200_000

_SORT_COLUMNS = ("url_key", "captured_at", "archive", "offset")
_RUN = "_run"


def url_key(url: Column) -> Column:
    """The form of a URL that sorts a site's pages together: ``http://www.A.org/b?y&x#z`` gives ``org,a)/b?x&y``.

    The scheme, user, ``www.``, default port and fragment are dropped, and the parameters are sorted.
    A URL without a host is its own key, and that of null is empty.
    """
    authority = regexp_replace(url_host(url), r"^(.*@)?(www\.)?|:(80|443)$", "")
    host = regexp_replace(authority, r":\d+$", "")
    port = regexp_extract(authority, r":\d+$", 0)
    path = coalesce(nullif(url_path(url), lit("")), lit("/"))
    query = nullif(regexp_extract(url, r"^[^?#]*\?([^#]*)", 1), lit(""))
    base_key = concat(
        array_join(reverse(split(host, r"\.")), ","), port, lit(")"), path
    )
    key = concat_ws("?", base_key, array_join(sort_array(split(query, "&")), "&"))
    return when(url_host(url) != "", key).otherwise(coalesce(url, lit("")))


def loser_tree_merge(runs: Sequence[Iterable[Entry]]) -> Iterator[Entry]:
    """Merge k sorted runs with about log2(k) comparisons per entry. Ties are broken by run order.

    Each internal node stores the loser of its comparison. When the winning run advances, only the
    comparisons on the path from its leaf to the root are repeated.
    """
    iterators = [iter(run) for run in runs]
    num_runs = len(iterators)

    def next_entry(run: int) -> tuple:
        """Advance a run and return ``(exhausted, entry, run)``, so that exhausted runs sort last."""
        for entry in iterators[run]:
            return False, entry, run
        return True, None, run

    winners = [None] * num_runs + [next_entry(run) for run in range(num_runs)]
    losers = [None] * num_runs
    for node in range(num_runs - 1, 0, -1):
        winners[node], losers[node] = sorted(winners[2 * node : 2 * node + 2])
    exhausted, entry, run = winners[1] if num_runs else (True, None, 0)
    while not exhausted:
        yield entry
        winner, node = next_entry(run), num_runs + run
        while node := node // 2:
            if losers[node] < winner:
                winner, losers[node] = losers[node], winner
        exhausted, entry, run = winner


def _merge_range(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if not (input_batches := list(batches)):
        return
    # A shuffle doesn't guarantee row order, so restore the order of each run segment by sequence number.
    table = pa.Table.from_batches(input_batches).sort_by(SEQUENCE)
    keys = [
        table[name].cast(pa.int64()) if name == "captured_at" else table[name]
        for name in _SORT_COLUMNS
    ]
    entries = list(zip(*(key.to_pylist() for key in keys), range(len(table))))
    run_offsets = [
        *np.flatnonzero(run_start_mask(table[_RUN].to_numpy())).tolist(),
        len(entries),
    ]
    merged = loser_tree_merge(
        [entries[start:end] for start, end in pairwise(run_offsets)]
    )
    yield from table.take(
        pa.array([entry[-1] for entry in merged], pa.int64())
    ).to_batches()


def build_capture_index(
    captures: DataFrame, range_captures: int = CAPTURES_PER_RANGE
) -> DataFrame:
    """Index the rows of ``read_archives``, without payloads, by URL key and capture time.

    Adds or replaces ``url_key``, ``index_order`` (globally increasing but not consecutive), ``capture_no``
    (one-based within the key), ``n_captures`` (count per key) and ``changed`` (whether the payload differs from
    the key's previous capture; true for the first). Timestamp ties are broken by archive and offset, and
    captures without a URL share the empty key. Partitions and their rows are in index order.
    """
    index_cols = ("url_key", "index_order", "capture_no", "n_captures", "changed")
    keyed = captures.drop(*index_cols).select(
        url_key(col("url")).alias("url_key"),
        coalesce("captured_at", timestamp_seconds(lit(0))).alias("captured_at"),
        coalesce("archive", lit("")).alias("archive"),
        coalesce("offset", lit(0)).alias("offset"),
        "payload_digest",
        struct("*").alias("capture"),
    )
    position_cols = {
        _RUN: spark_partition_id(),
        SEQUENCE: monotonically_increasing_id(),
    }
    runs = stored(keyed.sortWithinPartitions(*_SORT_COLUMNS).withColumns(position_cols))

    num_ranges = max(
        shuffle_tasks(captures.sparkSession), math.ceil(runs.count() / range_captures)
    )
    merged = runs.repartitionByRange(num_ranges, *_SORT_COLUMNS).mapInArrow(
        _merge_range, runs.schema
    )
    index = stored(merged.withColumns(position_cols).withColumnRenamed(_RUN, SLICE))

    num_slices = 1 + (index.agg(F.max(SLICE)).first()[0] or 0)
    histories = OrderedSlices(index, ["url_key"], num_slices).scan(
        previous=["payload_digest"]
    )
    changed = (col(POSITION) == 1) | ~equal_null(
        "payload_digest", "payload_digest_previous"
    )
    index_exprs = (
        col("url_key"),
        col(SEQUENCE),
        col(POSITION),
        col(GROUP_ROW_COUNT),
        changed,
    )
    return histories.select(
        "capture.*", *[expr.alias(name) for name, expr in zip(index_cols, index_exprs)]
    )
