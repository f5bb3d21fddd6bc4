"""Count tokens per document with multiple tokenizers in a single pass."""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Callable, Iterator, Sequence
from pathlib import Path

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from tokenizers import Tokenizer

from creditloom.llm.arrays import counts_to_offsets, iter_chunk_slices
from creditloom.llm.pre_split import PORTION_BYTES, character_classes, pre_tokenize

TokenCounter = Callable[[pa.Array], Sequence[int]]


def _rank_file_counter(content: bytes, classes: np.ndarray) -> TokenCounter:
    """Build a tiktoken counter that pre-tokenizes the texts so each distinct word is encoded only once."""
    ranks = {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encode = tiktoken.Encoding(
        "words", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary

    def count(texts: pa.Array) -> np.ndarray:
        words, text_offsets = pre_tokenize(texts, classes)
        words = words.dictionary_encode()
        tokens_per_word = np.array(
            [len(encode(word.decode())) for word in words.dictionary.to_pylist()],
            np.int64,
        )
        return np.diff(
            counts_to_offsets(tokens_per_word[words.indices.to_numpy()])[text_offsets]
        )

    return count


def _tokenizers_counter(content: bytes, _: np.ndarray) -> TokenCounter:
    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return lambda texts: [
        len(tokenizer.encode(text or "", add_special_tokens=False))
        for text in texts.to_pylist()
    ]


def _sentencepiece_counter(content: bytes, _: np.ndarray) -> TokenCounter:
    processor = sentencepiece.SentencePieceProcessor(model_proto=content)
    return lambda texts: [
        len(processor.encode(text or "")) for text in texts.to_pylist()
    ]


_COUNTERS = {
    ".tiktoken": _rank_file_counter,
    ".json": _tokenizers_counter,
    ".model": _sentencepiece_counter,
}


def tokenizer_version(path: str) -> str:
    """Return the file's stem plus a short content hash, so that a changed vocabulary is counted separately."""
    return (
        f"{Path(path).stem}@{hashlib.sha256(Path(path).read_bytes()).hexdigest()[:8]}"
    )


def count_tokens(docs: DataFrame, tokenizer_paths: Sequence[str]) -> DataFrame:
    """Return ``doc_id``, ``source``, ``lang``, ``tokenizer`` (its version) and ``n_tokens`` per row and tokenizer.

    Supports ``.tiktoken`` byte-level BPE rank files, Hugging Face tokenizers ``.json`` files and SentencePiece
    ``.model`` files. Special tokens are treated as ordinary text, and a null text has zero tokens.
    """
    if unsupported := [
        path for path in tokenizer_paths if Path(path).suffix not in _COUNTERS
    ]:
        raise ValueError(f"Not a known kind of tokenizer file: {unsupported[0]}")
    files = {
        tokenizer_version(path): (Path(path).suffix, Path(path).read_bytes())
        for path in tokenizer_paths
    }
    broadcast = docs.sparkSession.sparkContext.broadcast((files, character_classes()))

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        contents, classes = broadcast.value
        counters = {
            version: _COUNTERS[suffix](content, classes)
            for version, (suffix, content) in contents.items()
        }
        for chunk in (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_chunk_slices(batch["text"], PORTION_BYTES)
        ):
            for version, counter in counters.items():
                metadata = chunk.drop_columns("text").append_column(
                    "tokenizer", pa.repeat(version, len(chunk))
                )
                yield metadata.append_column(
                    "n_tokens", pa.array(counter(chunk["text"]), pa.int64())
                )

    string_cols = [col(name).cast("string") for name in ("source", "lang", "text")]
    input_df = docs.select(col("doc_id").cast("long"), *string_cols)
    return input_df.mapInArrow(
        count_partition,
        "doc_id long, source string, lang string, tokenizer string, n_tokens long",
    )
