"""Brute-force reference implementations of the distributed operators."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq


def load(folder: str, table: str) -> list[dict]:
    """Read a Parquet table as a list of dicts, replacing NaN with None."""
    rows = pq.read_table(Path(folder) / f"{table}.parquet").to_pylist()
    return [
        {name: None if _is_nan(value) else value for name, value in row.items()}
        for row in rows
    ]


def _is_nan(value: object) -> bool:
    return isinstance(value, float) and math.isnan(value)


def known(rows: Iterable, column: str) -> list:
    """Return the sorted non-null values of a column."""
    return sorted(row[column] for row in rows if row[column] is not None)


def group_rows(rows: Iterable, key: Callable) -> dict[object, list]:
    """Group rows by key, preserving input order within each group."""
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return dict(groups)


def pairwise_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compute AUC as the fraction of correctly ranked positive-negative pairs, counting ties as half."""
    labels = np.asarray(labels)
    scores = np.asarray(scores, dtype=float)
    positives = scores[labels == 1][:, None]
    negatives = scores[labels == 0][None, :]
    if not positives.size or not negatives.size:
        return None
    return float(np.mean((positives > negatives) + (positives == negatives) / 2))


def auc_from_rows(rows: Sequence, score_col: str = "score") -> float | None:
    """Compute ``pairwise_auc`` for rows with a ``label`` column."""
    return pairwise_auc(
        [row["label"] for row in rows], [row[score_col] for row in rows]
    )
