"""Token totals by source, language and tokenizer version, updated incrementally from signed deltas.

Totals are additive, so an update costs one pass over the changed documents and one over the totals;
the rest of the corpus is never rescanned.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    lit,
    raise_error,
    struct,
    to_json,
    when,
)

from creditloom.storage.versioned import StoredTable
from creditloom.storage.workspace import create_local_df

GROUP_COLUMNS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, n_documents long, n_tokens long"
)


def _signed_deltas(counts: DataFrame, sign: int) -> DataFrame:
    token_delta = sign * coalesce(col("n_tokens").cast("long"), lit(0))
    return counts.select(
        *GROUP_COLUMNS,
        lit(sign).cast("long").alias("n_documents"),
        token_delta.alias("n_tokens"),
    )


def inserted(counts: DataFrame) -> DataFrame:
    """Return deltas for new documents from their ``count_tokens`` rows. Every row is counted; a null count is 0."""
    return _signed_deltas(counts, 1)


def deletion_deltas(counts: DataFrame) -> DataFrame:
    """Return deltas for deleted documents from their most recently applied token counts."""
    return _signed_deltas(counts, -1)


def revision_deltas(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return deltas for documents whose count, source or language changed, given their old and new rows."""
    return deletion_deltas(before).union(inserted(after))


class TokenRollup:
    """Persisted token totals. Supports one writer at a time. A null source or language forms its own group."""

    def __init__(self, spark: SparkSession, path: str):
        self._table = StoredTable(spark, path)

    def totals(self) -> DataFrame:
        """Return ``n_documents`` and ``n_tokens`` for each non-empty group, as of the last committed batch."""
        return (
            self._table.read()
            if self._table.exists()
            else create_local_df(self._table.spark, [], _TOTALS_SCHEMA)
        )

    def commit(self, batch_id: str | int, *deltas: DataFrame) -> bool:
        """Apply a batch of deltas idempotently. Return False if ``batch_id`` was already committed, else True.

        A single marker commits the new totals and the batch id atomically, so an interrupted batch has no
        effect and is safe to retry. The whole batch fails if it subtracts more than a group contains.
        """
        tag = hashlib.sha256(str(batch_id).encode()).hexdigest()[:32]
        if self._table.find(tag):
            return False
        combined = reduce(DataFrame.unionByName, deltas, self.totals())
        new_totals = combined.groupBy(*GROUP_COLUMNS).agg(
            *[F.sum(name).alias(name) for name in ("n_documents", "n_tokens")]
        )
        n_documents = col("n_documents")
        n_tokens = col("n_tokens")
        is_invalid = (
            (n_documents < 0) | (n_tokens < 0) | ((n_documents == 0) & (n_tokens > 0))
        )
        error_message = concat(
            lit(f"Batch {batch_id} doesn't match the totals of "),
            to_json(struct(*GROUP_COLUMNS)),
        )
        self._table.replace(
            new_totals.where(
                when(is_invalid, raise_error(error_message)).otherwise(n_documents > 0)
            ),
            tag,
        )
        return True
