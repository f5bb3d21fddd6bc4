"""Test the tokenization automaton against the tokenizers library and naive BPE merging."""

from __future__ import annotations

import random
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, size
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from creditloom.llm import bpe
from creditloom.llm.bpe import BytePairCodec, tokenizer_path
from creditloom.llm.pre_split import character_classes, pre_tokenize
from creditloom.llm.queries import BYTE_BPE_FILE
from creditloom.llm.token_automaton import TokenAutomaton
from creditloom.storage.workspace import create_local_df
from tests.comparison import assert_rows_equal, physical_plan
from tests.llm.samples import EDGE_CASE_TEXTS, documents

TEXT_FRAGMENTS = [
    *"''' \t\n  stmdaé1²!<",
    "re",
    "ve",
    "ll",
    "'S",
    "\xa0",
    "\u2003",
    "\x85",
    "\x1c",
    "日",
    "\N{MAPLE LEAF}",
]


def random_strings(count, fragments):
    rng = random.Random(count)
    return ["".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(count)]


@pytest.fixture(scope="module")
def codec(spark):
    return BytePairCodec.load(spark, tokenizer_path(BYTE_BPE_FILE))


@pytest.fixture(scope="module")
def library():
    return Tokenizer.from_file(tokenizer_path(BYTE_BPE_FILE))


def test_pre_tokenize_matches_reference_tokenizer():
    code_points = [*range(0xD800), *range(0xE000, 0x34000, 3)]
    texts = [
        *random_strings(20_000, TEXT_FRAGMENTS),
        *("a{0}\n1{0}\n!{0}!".format(chr(cp)) for cp in code_points),
    ]
    words, offsets = pre_tokenize(pa.array(texts), character_classes())
    words = words.to_pylist()
    reference_split = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for text, (word_start, word_end) in zip(texts, pairwise(offsets), strict=True):
        assert words[word_start:word_end] == [
            text[start:end].encode() for _, (start, end) in reference_split(text)
        ]


def test_automaton_matches_sequential_merging_for_random_merges():
    rng = random.Random(1)
    for _ in range(200):
        vocab = [bytes([byte]) for byte in range(256)]
        merges = []
        mergeable_ids = list(b"ab")
        for _ in range(14):
            left, right = rng.choices(mergeable_ids, k=2)
            if vocab[left] + vocab[right] not in vocab:
                merges.append((left, right, len(vocab)))
                mergeable_ids.append(len(vocab))
                vocab.append(vocab[left] + vocab[right])
        automaton = TokenAutomaton.compile(vocab, merges)
        for word in [
            *vocab[256:],
            *(bytes(rng.choices(b"aab", k=rng.randrange(40))) for _ in range(30)),
        ]:
            merged = word.decode()
            for left, right, token in merges:
                merged = merged.replace(chr(left) + chr(right), chr(token))
            assert automaton.encode(word) == list(map(ord, merged))


def test_token_ids_match_reference_tokenizer_and_round_trip(spark, codec, library):
    texts = [
        *EDGE_CASE_TEXTS,
        " " * 50_000,
        "-" * 9_999,
        "<|endof",
        "text|>",
        *random_strings(3000, [*TEXT_FRAGMENTS, "<|endoftext|>"]),
    ]
    encoded_df = documents(spark, texts).select(
        "doc_id", codec.encode(col("text")).alias("ids")
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(encoded_df.withColumn("text", codec.decode(col("ids"))), expected)
    round_trip_df = documents(spark, texts).select(
        "doc_id", codec.round_trip(col("text")).alias("trip")
    )
    assert_rows_equal(round_trip_df.select("doc_id", "trip.*"), expected)
    assert (
        documents(spark, []).select(codec.decode(codec.encode(col("text")))).collect()
        == []
    )


def test_token_ids_stay_aligned_with_rows_when_batch_is_chunked(
    spark, codec, library, monkeypatch
):
    monkeypatch.setattr(bpe, "PORTION_BYTES", 200)
    texts = [*random_strings(300, TEXT_FRAGMENTS), None, "long " * 100]
    round_trip_df = documents(spark, texts).select(
        "doc_id", codec.round_trip(col("text")).alias("trip")
    )
    expected = [
        (doc_id, library.encode(text or "").ids, text or "")
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(round_trip_df.select("doc_id", "trip.*"), expected)


def test_reused_round_trip_column_is_evaluated_once(spark, codec):
    result = codec.round_trip(col("id"))
    df = spark.range(3).select(
        result["ids"].alias("a"),
        size(result["ids"]).alias("b"),
        result["decoded"].alias("c"),
    )
    assert physical_plan(df).count("round_trip(") == 1


def test_special_token_is_not_matched_across_text_boundaries():
    words, offsets = pre_tokenize(
        pa.array(["a<", "s>", "<s>"]), character_classes(), [b"<s>"]
    )
    assert (words.to_pylist(), offsets.tolist()) == (
        [b"a", b"<", b"s", b">", b"<s>"],
        [0, 2, 4, 5],
    )


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, codec, library):
    rng = random.Random(2)
    id_lists = [
        [50_256, 60_000],
        *(rng.choices(range(400), k=rng.randrange(6)) for _ in range(1500)),
    ]
    df = create_local_df(
        spark, enumerate([*id_lists, None, [None, -1]]), "number int, ids array<int>"
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert_rows_equal(
        df.select("number", codec.decode(col("ids"))), enumerate([*expected, "", ""])
    )


def test_rejects_non_byte_level_tokenizer(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BytePairCodec.load(spark, tokenizer_path("word_bpe_49k.json"))
