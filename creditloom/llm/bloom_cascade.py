"""Exact set membership over a known universe using a Bloom filter cascade (Larisch et al., 2017).

The first level stores the members. The second stores the first level's false positives from the universe,
the third stores the members that are false positives of the second, and so on until a level has none.
A key is a member if it matches an odd number of consecutive levels, starting from the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, bit_or

from creditloom.llm.arrays import HASH_STEP, mix64
from creditloom.llm.distributed import stored

# A level's probe count and its bit array as 64-bit words. With k probes, the false positive rate is 1 in 2**k.
BloomLevel = tuple[int, np.ndarray]

_MIN_PROBES = 3


def _hash_keys(keys: pa.Array) -> np.ndarray:
    """Compute two 64-bit hashes per key."""
    digests = b"".join(
        map(xxhash.xxh3_128_digest, keys.cast(pa.large_binary()).to_pylist())
    )
    return np.frombuffer(digests, "<u8").reshape(-1, 2)


def _probe_positions(
    digests: np.ndarray, depth: int, probe: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's word index and bit mask for the given level and probe."""
    salt = np.array([depth << 8 | probe], np.uint64) * HASH_STEP
    hashes = mix64(mix64(digests[:, 0] + salt) ^ digests[:, 1])
    return ((hashes >> 6) % num_words).view(np.int64), (1 << (hashes & 63)).view(
        np.int64
    )


def _matching_indices(digests: np.ndarray, depth: int, level: BloomLevel) -> np.ndarray:
    """Return the indices of the keys that match a level's Bloom filter."""
    num_probes, bits = level
    candidates = np.arange(len(digests))
    for probe in range(num_probes):
        word_indices, bit_masks = _probe_positions(
            digests[candidates], depth, probe, len(bits)
        )
        candidates = candidates[bits[word_indices] & bit_masks != 0]
    return candidates


def _build_level(
    keys: DataFrame, num_keys: int, depth: int, num_probes: int
) -> BloomLevel:
    """Build one Bloom filter. Bits are set on executors and merged in a shuffle, so only the result is collected."""
    num_words = math.ceil(num_keys * num_probes / math.log(2) / 64)

    def emit_bit_masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for digests in (_hash_keys(batch["key"]) for batch in batches):
            for probe in range(num_probes):
                yield pa.record_batch(
                    list(_probe_positions(digests, depth, probe, num_words)),
                    ["word", "bits"],
                )

    merged = (
        keys.mapInArrow(emit_bit_masks, "word long, bits long")
        .groupBy("word")
        .agg(bit_or("bits"))
        .toArrow()
    )
    bits = np.zeros(num_words, np.int64)
    bits[merged.column(0).to_numpy()] = merged.column(1).to_numpy()
    return num_probes, bits


def _filter_by_level(keys: DataFrame, depth: int, level: Broadcast) -> DataFrame:
    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for unique_keys in (batch["key"].unique() for batch in batches):
            yield pa.record_batch(
                {
                    "key": unique_keys.take(
                        _matching_indices(_hash_keys(unique_keys), depth, level.value)
                    )
                }
            )

    return keys.mapInArrow(filter_batches, "key string")


@dataclass(frozen=True)
class BloomCascade:
    """A cascade of broadcast Bloom filters, using about 1.44 * log2(universe / members) + 10 bits per member."""

    levels: Sequence[Broadcast]

    def contains(self, keys: pa.Array) -> np.ndarray:
        """Return a membership mask for a batch of keys. The result is exact for members and keys in the universe."""
        digests = _hash_keys(keys)
        candidates = np.arange(len(keys))
        is_member = np.zeros(len(keys), bool)
        for depth, level in enumerate(self.levels):
            candidates = candidates[
                _matching_indices(digests[candidates], depth, level.value)
            ]
            is_member[candidates] = depth % 2 == 0
        return is_member


def build_cascade(members: DataFrame, universe: DataFrame) -> BloomCascade:
    """Build a cascade that separates ``members`` from the rest of ``universe``. Each has a single string column.

    Nulls and duplicates are ignored. The universe is scanned twice and never shuffled: the first level
    is sized to produce about as many false positives as there are members.
    """
    sc = members.sparkSession.sparkContext
    included = stored(members.toDF("key").dropna().distinct())
    excluded = universe.toDF("key").dropna()
    num_excluded = excluded.agg(approx_count_distinct("key")).first()[0]
    levels: list[Broadcast] = []
    while num_included := included.count():
        depth = len(levels)
        num_probes = max(_MIN_PROBES, (num_excluded // num_included).bit_length())
        levels.append(
            sc.broadcast(_build_level(included, num_included, depth, num_probes))
        )
        matches = _filter_by_level(excluded, depth, levels[-1])
        included, excluded, num_excluded = (
            stored(matches if depth else matches.subtract(included)),
            included,
            num_included,
        )
    return BloomCascade(levels)
