"""Order each document's shingles by exact corpus-wide document frequency, rarest first.

Documents are processed in chunks of bounded size. Each chunk pre-aggregates its shingles and sends one entry
per distinct shingle to the bucket that counts it, and the bucket sends the totals back. This avoids skew: a
shingle found in a third of the corpus costs its bucket only one entry per chunk. Buckets return only shingles
that occur in at least two documents. The others sort first and can never match, so a join only needs to know
how many there are.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length
from pyspark.sql.pandas.types import from_arrow_schema

from creditloom.llm import arrays
from creditloom.llm.arrays import (
    Spans,
    to_list_array,
    list_offsets,
    list_values,
    counts_to_offsets,
    run_start_mask,
    sort_hashes,
)
from creditloom.llm.distributed import select_id_and_text
from creditloom.session import shuffle_tasks

# Number of parts the shingles are split into. A shingle's part is its code modulo PARTS.
PARTS = 8

# Bytes of input text per chunk and per bucket, about 1.5 million shingles each.
CHUNK_BYTES = 8 << 20
_CHUNK_ROWS = 30_000

# Schema of the messages exchanged between chunks and buckets. Each "holders" entry is a document's index in the
# chunk, or the negated document count if several contain the shingle. Each chunk also sends one manifest, the only
# message with doc_ids. It passes through its bucket unchanged and carries the postings of the multi-document shingles.
_MESSAGE_SCHEMA = pa.schema(
    {
        "bucket": pa.int32(),
        "chunk": pa.int64(),
        "shingles": pa.list_(pa.int64()),
        "holders": pa.list_(pa.int16()),
        "counts": pa.list_(pa.int64()),
        "doc_ids": pa.list_(pa.int64()),
    }
)


def _shingle_hashes(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return all shingle hashes, including duplicates, and the number of shingles in each text."""
    data, offsets = arrays.to_utf8_buffers(pc.ascii_lower(texts))
    words = Spans.of(data, offsets, arrays.is_non_whitespace(data))
    lengths = words.counts()
    padding = np.where(lengths > 0, np.maximum(width - lengths, 0), 0)
    padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], padding), 0)
    is_full_window = np.ones(len(padded), bool)
    is_full_window[
        np.cumsum(lengths + padding)[lengths > 0, None] - np.arange(1, width)
    ] = False
    return arrays.mix64(
        arrays.rolling_hashes(padded, width)[is_full_window]
    ), np.maximum(lengths + padding - width + 1, 0)


def _postings(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (shingle, document index) pairs, sorted by shingle."""
    hashes, counts = zip(
        *(
            _shingle_hashes(texts[row_slice], width)
            for row_slice in arrays.iter_chunk_slices(texts)
        )
    )
    shingles, order = sort_hashes(np.concatenate(hashes))
    doc_indices = np.repeat(
        np.arange(len(texts), dtype=np.int16), np.concatenate(counts)
    )[order]
    distinct = run_start_mask(shingles) | run_start_mask(doc_indices)
    return shingles[distinct].view(np.int64), doc_indices[distinct]


def _chunk_messages(
    docs: pa.RecordBatch, chunk_id: int, width: int, buckets: int
) -> Iterator[pa.RecordBatch]:
    shingles, doc_indices = _postings(docs["text"], width)
    run_starts = np.flatnonzero(run_start_mask(shingles))
    doc_counts = np.diff(run_starts, append=len(shingles))

    is_multi_doc = np.repeat(doc_counts > 1, doc_counts)
    manifest = (
        shingles[is_multi_doc],
        doc_indices[is_multi_doc],
        np.bincount(doc_indices, minlength=len(docs)),
        docs["doc_id"],
    )
    routing_keys = [int(arrays.mix64(np.array([chunk_id]))[0] % buckets)], [chunk_id]
    yield pa.record_batch(
        [
            *routing_keys,
            *(to_list_array(np.array([0, len(values)]), values) for values in manifest),
        ],
        schema=_MESSAGE_SCHEMA,
    )

    shingles, doc_indices = shingles[run_starts], np.where(
        doc_counts > 1, -doc_counts, doc_indices[run_starts]
    ).astype(np.int16)
    bucket_ids = (shingles % buckets).astype(np.min_scalar_type(buckets))
    # Sort by document index within each bucket, since runs of equal values compress well in the shuffle.
    order = np.lexsort((doc_indices, bucket_ids))
    bucket_ids = bucket_ids[order]
    starts = np.flatnonzero(run_start_mask(bucket_ids))
    list_columns = [
        to_list_array(np.append(starts, len(order)), values[order])
        for values in (shingles, doc_indices)
    ]
    routing_keys = bucket_ids[starts].astype(np.int32), np.full(len(starts), chunk_id)
    yield pa.record_batch(
        [
            *routing_keys,
            *list_columns,
            *[pa.nulls(len(starts), pa.list_(pa.int64()))] * 2,
        ],
        schema=_MESSAGE_SCHEMA,
    )


def _emit_count_requests(
    batches: Iterator[pa.RecordBatch], width: int, buckets: int, chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    row_bytes = math.ceil(chunk_bytes / _CHUNK_ROWS)
    chunks = (
        batch[row_slice]
        for batch in batches
        for row_slice in arrays.iter_chunk_slices(batch["text"], chunk_bytes, row_bytes)
    )
    for chunk_id, docs in enumerate(
        chunks, start=TaskContext.get().partitionId() << 32
    ):
        yield from _chunk_messages(docs, chunk_id, width, buckets)


def _count_shared_shingles(messages: pa.Table) -> pa.Table:
    """Count one bucket's shingles and filter each request to those that occur in at least two documents."""
    requests = messages.filter(messages["doc_ids"].is_null())
    shingles = list_values(requests["shingles"])
    doc_indices = list_values(requests["holders"])
    sorted_shingles, order = sort_hashes(shingles.view(np.uint64))
    run_offsets = np.append(np.flatnonzero(run_start_mask(sorted_shingles)), len(order))
    doc_freqs = np.empty(len(order), np.int64)
    doc_freqs[order] = np.repeat(
        np.diff(counts_to_offsets(np.maximum(-doc_indices[order], 1))[run_offsets]),
        np.diff(run_offsets),
    )

    is_shared = doc_freqs > 1
    offsets = counts_to_offsets(is_shared)[list_offsets(requests["shingles"])]
    list_columns = [
        to_list_array(offsets, values[is_shared])
        for values in (shingles, doc_indices, doc_freqs)
    ]
    responses = pa.table(
        [requests["bucket"], requests["chunk"], *list_columns, requests["doc_ids"]],
        schema=_MESSAGE_SCHEMA,
    )
    return pa.concat_tables(
        [
            responses,
            messages.filter(messages["doc_ids"].is_valid()).cast(_MESSAGE_SCHEMA),
        ]
    )


def _assemble_shingle_sets(messages: pa.Table, percent: int) -> pa.Table:
    """Build each document's sorted list of shared shingles from one chunk's manifest and count responses."""
    manifest = messages.filter(messages["doc_ids"].is_valid())
    responses = messages.filter(messages["doc_ids"].is_null())
    multi_doc_shingles, multi_doc_indices, n_shingles = (
        list_values(manifest[name]) for name in ("shingles", "holders", "counts")
    )
    shingles, doc_indices, doc_freqs = (
        list_values(responses[name]) for name in ("shingles", "holders", "counts")
    )
    is_single = doc_indices >= 0
    multi_doc_freqs = doc_freqs[~is_single][
        sort_hashes(shingles[~is_single].view(np.uint64))[1]
    ][np.cumsum(run_start_mask(multi_doc_shingles)) - 1]
    shingles = np.concatenate([shingles[is_single], multi_doc_shingles])
    doc_indices = np.concatenate([doc_indices[is_single], multi_doc_indices])
    doc_freqs = np.concatenate([doc_freqs[is_single], multi_doc_freqs])

    n_shared = np.bincount(doc_indices, minlength=len(n_shingles))
    is_candidate = (100 * n_shared >= percent * n_shingles) & (n_shingles > 0)
    candidate_mask = is_candidate[doc_indices]
    shingles = shingles[candidate_mask]
    doc_indices = doc_indices[candidate_mask]
    doc_freqs = doc_freqs[candidate_mask]
    # Shingles from the same quoted passage share a frequency, so assigning parts by frequency separates passages.
    codes = shingles - shingles % PARTS + (2 * doc_freqs + shingles % 2) % PARTS
    shared = to_list_array(
        counts_to_offsets(n_shared * is_candidate),
        codes[np.lexsort((codes, doc_freqs, doc_indices))],
        ~is_candidate,
    )
    return pa.table(
        {
            "doc_id": pc.list_flatten(manifest["doc_ids"]),
            "n_shingles": n_shingles,
            "shared": shared,
        }
    )


def rare_first_shingles(
    docs: DataFrame, width: int, percent: int, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``shared`` (codes of shingles also found in another row) for each row.

    ``shared`` follows a single corpus-wide ordering, rarest first. It is null when it covers less than
    ``percent`` of the document's shingles, since no other document can then reach that similarity.
    """
    docs = select_id_and_text(docs)
    text_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    buckets = max(shuffle_tasks(docs.sparkSession), math.ceil(text_bytes / chunk_bytes))
    schema = from_arrow_schema(_MESSAGE_SCHEMA)

    def assemble_chunk(messages: pa.Table) -> pa.Table:
        return _assemble_shingle_sets(messages, percent)

    # Sort so that a retried task produces the same chunks.
    sorted_docs = docs.sortWithinPartitions("doc_id", "text")
    requests = sorted_docs.mapInArrow(
        partial(
            _emit_count_requests, width=width, buckets=buckets, chunk_bytes=chunk_bytes
        ),
        schema,
    )
    by_bucket = requests.repartitionById(
        shuffle_tasks(docs.sparkSession), col("bucket")
    ).groupBy("bucket")
    by_chunk = by_bucket.applyInArrow(_count_shared_shingles, schema).groupBy("chunk")
    return by_chunk.applyInArrow(
        assemble_chunk, "doc_id long, n_shingles long, shared array<long>"
    )
