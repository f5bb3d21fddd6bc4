"""An exact Jaccard self-join on word shingles, using prefix filtering (PPJoin+; Xiao et al., 2008).

Two sets that meet the similarity threshold must share a shingle in their prefixes (their rarest shingles).
Sets are joined on prefix shingles, and the length, positional and suffix filters prune most pairs within the
join. Each remaining pair is verified once on the full sets. Identical sets are deduplicated to one representative.
"""

from __future__ import annotations

import operator
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    ceil,
    coalesce,
    col,
    explode,
    first,
    greatest,
    isnotnull,
    least,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from creditloom.llm.arrays import (
    list_offsets,
    list_values,
    counts_to_offsets,
    ragged_indices,
)
from creditloom.llm.components import connected_components
from creditloom.llm.distributed import stored, with_group_aggregates, exclude_documents
from creditloom.llm.shingles import CHUNK_BYTES, PARTS, rare_first_shingles

# Approximate number of sets per tile side when pairing the sets that share a prefix shingle.
SETS_PER_TILE = 1_000

_PART_SUFFIX_SIZE_COLUMNS = [f"rest_{part}" for part in range(PARTS)]
_PAIR_COLUMNS = ["low", "high"]


def _prefix_entries(
    batches: Iterator[pa.RecordBatch], percent: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per prefix shingle with the size of the suffix starting there, in total and per hash bucket."""
    for batch in batches:
        codes = list_values(batch["shared"])
        offsets = list_offsets(batch["shared"])
        sizes = batch["n_shingles"].to_numpy()
        min_overlap = (percent * sizes + 99) // 100
        rows, positions = ragged_indices(np.diff(offsets) - min_overlap + 1)
        start = offsets[rows] + positions
        end = offsets[rows + 1]
        entries = {
            "shingle": codes[start],
            "doc_id": batch["doc_id"].take(rows),
            "size": sizes[rows],
            "rest": end - start,
        }
        buckets = (codes % PARTS).astype(np.int8)
        for bucket, name in enumerate(_PART_SUFFIX_SIZE_COLUMNS):
            cumulative_counts = counts_to_offsets(buckets == bucket)
            entries[name] = cumulative_counts[end] - cumulative_counts[start]
        yield pa.record_batch(entries)


def _ordered_pair(left: Column, right: Column) -> list[Column]:
    return [least(left, right).alias("low"), greatest(left, right).alias("high")]


def _with_component(
    df: DataFrame, labels: DataFrame, id_col: str, output_col: str
) -> DataFrame:
    labelled = df.join(labels.toDF(id_col, output_col), id_col, "left")
    return labelled.withColumn(output_col, coalesce(output_col, id_col))


@dataclass(frozen=True)
class ShingleSets:
    """The shingle sets of a corpus, prepared for a similarity self-join.

    A document's set holds its distinct word n-grams of length ``width``, after lowercasing A-Z and splitting on
    ASCII whitespace. A shorter text is a single shingle. Null or blank texts have empty sets and never match;
    neither do rows with a null ``doc_id``. Two documents match if their Jaccard similarity is at least
    ``percent`` / 100. Rows with the same ``doc_id`` count as one document with the union of their matches.
    Shingles are compared by 61-bit hashes. Columns other than ``doc_id`` and ``text`` are ignored.
    """

    members: DataFrame
    sets: DataFrame
    percent: int
    tile_sets: int = SETS_PER_TILE

    @classmethod
    def of(
        cls,
        docs: DataFrame,
        width: int = 5,
        percent: int = 80,
        chunk_bytes: int = CHUNK_BYTES,
    ) -> ShingleSets:
        """Sort each document's shingles and deduplicate the sets, using the minimum ``doc_id`` as representative."""
        if width < 1 or not 0 < percent <= 100:
            raise ValueError("width must be positive, and percent between 1 and 100")
        # A set containing a shingle unique to its row cannot be a duplicate of another set.
        unique_set_id = when(F.size("shared") < col("n_shingles"), col("doc_id"))
        digest = struct(
            xxhash64("shared"), xxhash64("n_shingles", "shared"), unique_set_id
        )
        set_key = when(isnotnull("shared") & isnotnull("doc_id"), digest)
        members = stored(
            rare_first_shingles(docs, width, percent, chunk_bytes).withColumn(
                "set", set_key
            )
        )
        set_aggs = [first(name).alias(name) for name in ("n_shingles", "shared")]
        sets = (
            members.where(col("set").isNotNull())
            .groupBy("set")
            .agg(F.min("doc_id").alias("doc_id"), *set_aggs)
        )
        return cls(members.drop("shared"), stored(sets), percent)

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's minimum id) for each input row.

        Pairs that are already connected cannot change the result, so large near-duplicate clusters are never
        compared all-pairs. Each set is first compared with the leader of its most frequent prefix shingle.
        All cross-component candidates are then generated, and the top-scoring one per component pair is
        verified. Finally, any candidates that still span different components are verified.
        """
        entries = self._entries()
        leader_pairs = stored(self._leader_pairs(entries))
        labels = connected_components(
            stored(self._verified(leader_pairs).select(*_PAIR_COLUMNS))
        )

        candidates = self._candidates(
            stored(
                _with_component(entries.drop("leader"), labels, "doc_id", "component")
            )
        )
        pending = stored(candidates.join(leader_pairs, _PAIR_COLUMNS, "left_anti"))
        if not pending.isEmpty():
            best_pair = F.max(struct("promise", *_PAIR_COLUMNS)).alias("best")
            top_candidates = stored(
                pending.groupBy("components")
                .agg(best_pair)
                .select("best.low", "best.high")
            )
            labels = self._merged(labels, top_candidates)
            pending = pending.select(*_PAIR_COLUMNS).join(
                top_candidates, _PAIR_COLUMNS, "left_anti"
            )
            pending = _with_component(
                _with_component(pending, labels, "low", "of_low"),
                labels,
                "high",
                "of_high",
            )
            labels = self._merged(
                labels, pending.where(col("of_low") != col("of_high"))
            )
        return self._per_member(
            _with_component(self.sets, labels, "doc_id", "component_id"), "component_id"
        )

    def links(self) -> DataFrame:
        """Return all matching pairs of distinct sets: representatives ``low`` and ``high``, and their ``jaccard``."""
        entries = self._entries().drop("leader").withColumn("component", col("doc_id"))
        return self._verified(stored(self._candidates(entries)))

    def membership(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and the ``representative`` used in ``links`` for each input row."""
        return self._per_member(
            self.sets.withColumnRenamed("doc_id", "representative"), "representative"
        )

    def _per_member(self, set_labels: DataFrame, label_col: str) -> DataFrame:
        matched = self.members.join(set_labels.select("set", label_col), "set")
        singletons = self.members.where(col("set").isNull()).withColumn(
            label_col, col("doc_id")
        )
        return stored(matched.drop("set")).unionByName(singletons.drop("set"))

    def _suffices(self, overlap: Column, total_size: Column) -> Column:
        return (100 + self.percent) * overlap >= self.percent * total_size

    def _filters(self, left: Column, right: Column) -> tuple[Column, Column]:
        """Return the filter predicate and a similarity bound, assuming this is the sets' first common shingle.

        The suffix filter partitions both suffixes into the same hash buckets. The overlap within each bucket
        is at most the smaller of the two counts.
        """
        sizes = left["size"], right["size"]
        length_filter = 100 * least(*sizes) >= self.percent * greatest(*sizes)
        position_filter = self._suffices(
            least(left["rest"], right["rest"]), sizes[0] + sizes[1]
        )
        max_overlap = reduce(
            operator.add,
            [least(left[name], right[name]) for name in _PART_SUFFIX_SIZE_COLUMNS],
        )
        suffix_filter = self._suffices(max_overlap, sizes[0] + sizes[1])
        return length_filter & position_filter & suffix_filter, max_overlap / (
            sizes[0] + sizes[1]
        )

    def _entries(self) -> DataFrame:
        """Return prefix entries that could yield a pair, with each shingle's set count (``crowd``) and ``leader``.

        The first common shingle of a pair must fall within a shorter prefix (the indexing prefix) of the smaller
        set. Among the sets with the shingle in that prefix, the leader is the one where it appears earliest.
        """
        schema = ", ".join(
            f"{name} long"
            for name in (
                "shingle",
                "doc_id",
                "size",
                "rest",
                *_PART_SUFFIX_SIZE_COLUMNS,
            )
        )
        entries = self.sets.drop("set").mapInArrow(
            partial(_prefix_entries, percent=self.percent), schema
        )
        size, suffix_size = col("size"), col("rest")
        in_index_prefix = self._suffices(suffix_size, 2 * size)
        leader_key = struct(
            (size - suffix_size).alias("rarer"),
            "doc_id",
            "size",
            "rest",
            *_PART_SUFFIX_SIZE_COLUMNS,
        )
        shingle_aggs = {
            "crowd": (F.sum, lit(1)),
            "least_size": (F.min, when(in_index_prefix, size)),
            "leader": (F.min, when(in_index_prefix, leader_key)),
        }
        entries = with_group_aggregates(entries, "shingle", "doc_id", shingle_aggs)
        can_match = (col("crowd") > 1) & self._suffices(
            suffix_size, size + col("least_size")
        )
        return stored(entries.where(can_match).drop("least_size"))

    def _leader_pairs(self, entries: DataFrame) -> DataFrame:
        passes_filters, _ = self._filters(
            struct("size", "rest", *_PART_SUFFIX_SIZE_COLUMNS), col("leader")
        )
        candidates = entries.where(
            (col("doc_id") != col("leader.doc_id")) & passes_filters
        )
        leaders = candidates.groupBy("doc_id").agg(
            F.max(struct("crowd", "leader.doc_id"))["doc_id"].alias("leader")
        )
        return leaders.select(*_ordered_pair(col("doc_id"), col("leader"))).distinct()

    def _candidates(self, entries: DataFrame) -> DataFrame:
        """Return distinct cross-component pairs of sets that share a prefix shingle and pass the filters.

        For each shingle, the sets outside its largest component are joined with all of its sets, tile by tile.
        """
        n_sets = col("count")
        shingle_aggs = [
            F.max(struct(n_sets, "component"))["component"].alias("largest"),
            ceil((F.sum(n_sets) - F.max(n_sets)) / self.tile_sets).alias("rows"),
            ceil(F.sum(n_sets) / self.tile_sets).alias("columns"),
        ]
        grids = (
            entries.groupBy("shingle", "component")
            .count()
            .groupBy("shingle")
            .agg(*shingle_aggs)
        )
        eligible = entries.join(stored(grids.where(col("rows") > 0)), "shingle")
        in_largest = col("component") == col("largest")
        entry = struct(
            "doc_id",
            "component",
            in_largest.alias("in_largest"),
            "size",
            "rest",
            *_PART_SUFFIX_SIZE_COLUMNS,
        )

        def assign_tiles(
            df: DataFrame, alias: str, hash_axis: str, replicate_axis: str
        ) -> DataFrame:
            hashed_index = pmod(xxhash64("doc_id"), col(hash_axis)).alias(hash_axis)
            replica_index = explode(sequence(lit(0), col(replicate_axis) - 1)).alias(
                replicate_axis
            )
            return df.select("shingle", hashed_index, replica_index, entry.alias(alias))

        left_tiles = assign_tiles(eligible.where(~in_largest), "one", "rows", "columns")
        joined = left_tiles.join(
            assign_tiles(eligible, "other", "columns", "rows"),
            ["shingle", "rows", "columns"],
        )
        left, right = col("one"), col("other")
        passes_filters, score = self._filters(left, right)
        pairs = joined.where(
            (right["in_largest"] | (left["component"] < right["component"]))
            & passes_filters
        )
        components = struct(
            *_ordered_pair(left["component"], right["component"])
        ).alias("components")
        return pairs.groupBy(
            *_ordered_pair(left["doc_id"], right["doc_id"]), components
        ).agg(F.max(score).alias("promise"))

    def _verified(self, pairs: DataFrame) -> DataFrame:
        pairs = pairs.select(*_PAIR_COLUMNS)
        for side in _PAIR_COLUMNS:
            sets = self.sets.select("doc_id", "n_shingles", "shared").toDF(
                side, f"{side}_size", f"{side}_shared"
            )
            pairs = pairs.join(sets, side)
        overlap = F.size(array_intersect("low_shared", "high_shared")).cast("long")
        total_size = col("low_size") + col("high_size")
        matches = pairs.where(self._suffices(overlap, total_size))
        return matches.select(
            *_PAIR_COLUMNS, (overlap / (total_size - overlap)).alias("jaccard")
        )

    def _merged(self, labels: DataFrame, pairs: DataFrame) -> DataFrame:
        edges = stored(self._verified(pairs).select(*_PAIR_COLUMNS))
        return labels if edges.isEmpty() else connected_components(labels.union(edges))


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the minimum ``doc_id`` in each near-duplicate component, preserving all columns.

    Documents without matches are kept. Rows with the same ``doc_id`` and ``text`` are deduplicated.
    """
    components = ShingleSets.of(docs, width, percent).components()
    deduplicated = exclude_documents(
        docs, components.where(col("doc_id") != col("component_id"))
    )
    ids_are_unique = (
        components.groupBy("doc_id").count().where(col("count") > 1).count() == 0
    )
    return (
        deduplicated
        if ids_are_unique
        else deduplicated.dropDuplicates(["doc_id", "text"])
    )
