"""Byte-level BPE encoding and decoding as column functions, driven by a tokenization automaton."""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from creditloom.llm.arrays import to_list_array, list_offsets, iter_chunk_slices
from creditloom.llm.pre_split import PORTION_BYTES, character_classes, pre_tokenize
from creditloom.llm.token_automaton import TokenAutomaton

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Tokenizer files store these bytes as their Latin-1 characters; the rest map to consecutive code points from U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

_DECODE_BATCH_ROWS = 512


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the path of a tokenizer file in ``folder``, defaulting to the ``TOKENIZER_DIR`` environment variable."""
    if not (folder := folder or os.environ.get(TOKENIZER_DIR_ENV_VAR)):
        raise ValueError(
            f"Pass the folder that holds {name}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return os.path.join(folder, name)


def _require_plain_byte_level(spec: dict) -> None:
    model = spec["model"]
    pre_tokenizer = spec.get("pre_tokenizer") or {}
    unsupported_options = [
        spec.get("normalizer"),
        pre_tokenizer.get("add_prefix_space"),
        not pre_tokenizer.get("use_regex", True),
        *(
            model.get(name)
            for name in (
                "dropout",
                "continuing_subword_prefix",
                "end_of_word_suffix",
                "ignore_merges",
            )
        ),
        *(
            token.get(name)
            for token in spec.get("added_tokens", [])
            for name in ("single_word", "lstrip", "rstrip")
        ),
    ]
    if (
        model.get("type") != "BPE"
        or pre_tokenizer.get("type") != "ByteLevel"
        or any(unsupported_options)
    ):
        raise ValueError(
            "Only plain byte-level BPE, without a normalizer or further options, can be compiled"
        )


def _compile_tokenizer(spec: dict) -> tuple[TokenAutomaton, dict[bytes, int]]:
    """Compile a tokenizer spec into an automaton and a mapping of special tokens to their ids."""
    _require_plain_byte_level(spec)
    vocabulary = spec["model"]["vocab"]
    special_tokens = {
        token["content"].encode(): token["id"] for token in spec.get("added_tokens", [])
    }
    unicode_to_byte = dict(
        enumerate(sorted(set(range(256)) - set(_PRINTABLE_BYTES)), start=0x100)
    )
    labels = [b""] * (1 + max([*vocabulary.values(), *special_tokens.values()]))
    for token_text, token_id in vocabulary.items():
        labels[token_id] = token_text.translate(unicode_to_byte).encode(
            "latin-1", "ignore"
        )
    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in spec["model"]["merges"]
    )
    merges = [
        (vocabulary[left], vocabulary[right], vocabulary[left + right])
        for left, right in pairs
    ]
    automaton = TokenAutomaton.compile(labels, merges)
    for label, token_id in special_tokens.items():
        automaton.labels[token_id] = label
    return automaton, special_tokens


def _encode(batches: Iterator[pa.Array], tables: Broadcast) -> Iterator[pa.Array]:
    """Encode texts one chunk at a time to limit memory use, tokenizing each distinct word once per chunk."""
    automaton_fields, special_tokens, char_classes = tables.value
    encode_word = TokenAutomaton(*automaton_fields).encode
    for texts in (
        batch[chunk]
        for batch in batches
        for chunk in iter_chunk_slices(batch, PORTION_BYTES)
    ):
        words, word_offsets = pre_tokenize(texts, char_classes, list(special_tokens))
        words = words.dictionary_encode()
        encoded_words = (
            [special_tokens[word]] if word in special_tokens else encode_word(word)
            for word in words.dictionary.to_pylist()
        )
        token_ids = pa.array(encoded_words, pa.list_(pa.int32())).take(words.indices)
        yield to_list_array(
            token_ids.offsets.to_numpy()[word_offsets], token_ids.values
        )


def _decode(ids: pa.Array, tables: Broadcast) -> pa.Array:
    labels = pa.array([*TokenAutomaton(*tables.value[0]).labels, b""])
    decoded = []
    for rows in (
        ids.slice(start, _DECODE_BATCH_ROWS)
        for start in range(0, max(len(ids), 1), _DECODE_BATCH_ROWS)
    ):
        flat_ids = pc.list_flatten(rows).fill_null(-1).to_numpy()
        token_bytes = labels.take(
            np.where(
                (flat_ids >= 0) & (flat_ids < len(labels)), flat_ids, len(labels) - 1
            )
        )
        text_bytes = pc.binary_join(to_list_array(list_offsets(rows), token_bytes), b"")
        decoded.append(
            pa.array(
                [data.decode(errors="replace") for data in text_bytes.to_pylist()],
                pa.string(),
            )
        )
    return pa.concat_arrays(decoded)


@dataclass(frozen=True)
class BytePairCodec:
    """A compiled tokenizer. Its lookup tables are broadcast, and their size depends only on the vocabulary."""

    tables: Broadcast

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BytePairCodec:
        """Load and compile a Hugging Face ``tokenizers`` byte-level BPE file, ignoring truncation and padding."""
        automaton, special_tokens = _compile_tokenizer(
            json.loads(Path(path).read_bytes())
        )
        return cls(
            spark.sparkContext.broadcast(
                (tuple(automaton), special_tokens, character_classes())
            )
        )

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids. Special tokens in the text map to their own ids; none are added.

        Null and empty strings both produce an empty array.
        """
        tables = self.tables

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            return _encode(batches, tables)

        # Mark the UDF nondeterministic so the optimizer doesn't inline and rerun it wherever the ids are used.
        return encode.asNondeterministic()(text.cast("string"))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, including special tokens.

        Null and unknown ids are skipped, and invalid UTF-8 bytes are replaced with U+FFFD.
        """
        tables = self.tables

        @arrow_udf("string")
        def decode(ids: pa.Array) -> pa.Array:
            return _decode(ids, tables)

        return decode(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one Python worker instead of two, returning a struct of ``ids`` and ``decoded``."""
        tables = self.tables

        @arrow_udf("ids array<int>, decoded string")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in _encode(batches, tables):
                yield pa.StructArray.from_arrays(
                    [ids, _decode(ids, tables)], ["ids", "decoded"]
                )

        return round_trip(text.cast("string"))
