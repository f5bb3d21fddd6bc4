"""Cross-validation folds that depend only on the keys and a seed, never on row order or file layout."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    conv,
    lit,
    md5,
    pmod,
    shiftright,
    struct,
    substring,
    xxhash64,
)

from creditloom.operators.columns import project
from creditloom.operators.ordering import POSITION, SEQUENCE, SLICE, OrderedSlices
from creditloom.session import shuffle_tasks

FOLD = "fold"
FOLD_COUNT = 5
FOLDS = tuple(range(1, FOLD_COUNT + 1))
FOLD_SEED = 546789


def assign_folds(
    df: DataFrame, key: str, num_folds: int = FOLD_COUNT, seed: int = FOLD_SEED
) -> DataFrame:
    """Add a 1-based ``fold`` column, assigned round-robin after ordering by a seeded hash of the unique key.

    Fold sizes differ by at most one, with the larger folds first. The leading bits of the hash split the
    rows into evenly sized range partitions without sampling the data.
    """
    slice_bits = max(1, (shuffle_tasks(df.sparkSession) - 1).bit_length())
    key_hash = xxhash64(lit(seed).cast("bigint"), key)
    sliced_df = df.withColumns(
        {
            SLICE: shiftright(key_hash, 64 - slice_bits).cast("int"),
            SEQUENCE: struct(key_hash, key),
        }
    )
    ranked_df = OrderedSlices(sliced_df, keys=[], count=2**slice_bits).scan()
    assigned_df = ranked_df.withColumn(
        FOLD, (pmod(col(POSITION) - 1, num_folds) + 1).cast("int")
    )
    return project(assigned_df, [*df.columns, FOLD])


def hash_fold(key: str, num_folds: int = FOLD_COUNT, seed: int = FOLD_SEED) -> Column:
    """Hash the key to a fold. Assignments are stable when rows are added, but fold sizes are only roughly equal."""
    digest = md5(concat(lit(f"{seed}:"), col(key).cast("string")))
    return (
        pmod(conv(substring(digest, 1, 8), 16, 10).cast("bigint"), num_folds) + 1
    ).cast("int")


def fold_split(df: DataFrame, fold: int) -> tuple[DataFrame, DataFrame]:
    """Split the rows into training and held-out sets for the given fold."""
    return df.where(col(FOLD) != fold), df.where(col(FOLD) == fold)
