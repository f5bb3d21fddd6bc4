"""The share of each key's rows in every vocabulary category, in wide or long format, including zeros."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    get,
    isnotnull,
    lit,
    map_from_entries,
    posexplode,
    sequence,
    struct,
    transform,
    transform_values,
    when,
)

from creditloom.functions.aggregates import row_count, share_of
from creditloom.functions.names import quoted
from creditloom.functions.scalars import array_literal
from creditloom.operators.aggregates import roll_up, drop_null_keys
from creditloom.operators.columns import cast_to_string, to_long
from creditloom.operators.encoding import MAX_COUNTERS, Categories, indicator_names
from creditloom.operators.joins import LookupTable
from creditloom.storage.workspace import create_local_df

_SHARES = "_shares"


class CategoryShareFeatures:
    """Category share features for a table. Null and out-of-vocabulary values count only in the denominator.

    Small vocabularies add one conditional aggregate per category to the existing per-key aggregation.
    Larger ones are counted in long format by key and category, then pivoted once per key, so the cost per
    input row doesn't grow with the vocabulary. Both strategies give the same result.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        categories: Categories,
        prefixes: Mapping[str, str],
        taken: Iterable[str] = (),
    ):
        self._rows = cast_to_string(df, categories)
        self._key = key
        self._prefixes = prefixes
        self._categories = indicator_names(categories, prefixes, taken)
        self._few = len(self._categories) <= MAX_COUNTERS

    def conditions(self) -> dict[str, Column]:
        """Return the category predicate for each share to aggregate directly. Empty for large vocabularies."""
        direct_shares = self._categories.items() if self._few else ()
        return {
            share_col: col(quoted(name)).cast("string") == category
            for share_col, (name, category) in direct_shares
        }

    def complete(self, features: DataFrame) -> DataFrame:
        """Add the shares not covered by ``conditions`` to the per-key aggregates in ``features``."""
        if self._few:
            return features
        share_exprs = [
            f"coalesce({_SHARES}[{index}], 0D)"
            for index in range(len(self._categories))
        ]
        joined = features.join(self._by_slot(), self._key).selectExpr(
            *map(quoted, features.columns), *share_exprs
        )
        return joined.toDF(*features.columns, *self._categories)

    def roll_up(self, aggs: Mapping[str, Column]) -> DataFrame:
        """Return one row per key, with ``aggs`` followed by all category shares."""
        return self.complete(self._counted(aggs))

    def long_roll_up(self, aggs: Mapping[str, Column]) -> DataFrame:
        """Return ``roll_up`` in long format: one row per key and ``feature``, with its ``value``.

        Feature names are data rather than column names here, so they need no sanitizing.
        """
        aggregated = self._counted(aggs)
        values = array(
            *[col(quoted(name)).cast("double") for name in aggregated.columns[1:]]
        )
        if not self._few:
            aggregated = aggregated.join(self._by_slot(), self._key)
            indices = sequence(lit(0), lit(len(self._categories) - 1))
            values = concat(
                values,
                transform(
                    indices, lambda index: coalesce(col(_SHARES)[index], lit(0.0))
                ),
            )
        names = [
            *aggs,
            *(
                self._prefixes[name] + category
                for name, category in self._categories.values()
            ),
        ]
        exploded = aggregated.select(
            self._key, posexplode(values).alias("slot", "value")
        )
        return exploded.select(
            self._key,
            get(array_literal(names, "string"), "slot").alias("feature"),
            "value",
        )

    def _counted(self, aggs: Mapping[str, Column]) -> DataFrame:
        share_aggs = {
            name: share_of(condition) for name, condition in self.conditions().items()
        }
        return roll_up(self._rows, [self._key], {**aggs, **share_aggs})

    def _by_slot(self) -> DataFrame:
        """Return a sparse map of vocabulary index to nonzero share per key, no larger than the key's output."""
        spark, key = self._rows.sparkSession, self._key
        vocab_rows = [
            (*pair, index) for index, pair in enumerate(self._categories.values())
        ]
        vocab_df = create_local_df(
            spark, vocab_rows, "column_name string, category string, slot int"
        )
        cols = sorted({name for name, _ in self._categories.values()})
        long_df = to_long(
            drop_null_keys(self._rows, [key]), [key], cols, value="category"
        )
        counts = long_df.groupBy(key, "column_name", "category").agg(
            row_count().alias("cells")
        )
        vocab_counts = collect_list(when(isnotnull("slot"), struct("slot", "cells")))
        per_key = (
            LookupTable.of(vocab_df, ["column_name", "category"])
            .join(counts)
            .groupBy(key)
        )
        aggregated = per_key.agg(
            map_from_entries(vocab_counts).alias("known"),
            (F.sum("cells") / len(cols)).alias("rows"),
        )
        return aggregated.select(
            key,
            transform_values("known", lambda _, count: count / col("rows")).alias(
                _SHARES
            ),
        )
