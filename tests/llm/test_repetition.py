"""Test repetition coverage metrics against a brute-force word n-gram count."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, isnull

from creditloom.llm.arrays import sort_hashes
from creditloom.llm.repetition import (
    NGRAM_SHARE_LIMITS,
    RepetitionLimits,
    drop_repetitive,
    repetition_profile,
)
from tests.comparison import assert_rows_equal, physical_plan
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_colliding_columns,
)


def reference_profile(text):
    split = re.compile(r"[^\x20\x09-\x0D]+").findall
    words = split(text or "")
    line_counts = Counter(line for line in (text or "").split("\n") if split(line))
    n_chars = sum(map(len, words))

    def find_repeated_positions(n, n_skipped):
        starts_by_ngram = {}
        for start in range(len(words) - n + 1):
            starts_by_ngram.setdefault(tuple(words[start : start + n]), []).append(
                start
            )
        repeat_starts = (
            start
            for starts in starts_by_ngram.values()
            if len(starts) > 1
            for start in starts[n_skipped:]
        )
        return {pos for start in repeat_starts for pos in range(start, start + n)}

    repeat_words = len(find_repeated_positions(3, 0))
    repeated_chars = [
        sum(
            (count - 1) * len("".join(split(line)))
            for line, count in line_counts.items()
        )
    ]
    repeated_chars += [
        sum(len(words[pos]) for pos in find_repeated_positions(n, 1))
        for n in NGRAM_SHARE_LIMITS
    ]
    shares = [count / max(n_chars, 1) for count in repeated_chars]
    limits = [0.2, *NGRAM_SHARE_LIMITS.values()]
    failed = len(words) < 50 or 2 * repeat_words > len(words)
    is_kept = not failed and all(
        count <= 120 or share <= limit
        for count, share, limit in zip(repeated_chars, shares, limits)
    )
    counts = (
        len(words),
        n_chars,
        len(re.findall("[#*$%&|<>]", text or "")),
        line_counts.total() - len(line_counts),
        repeat_words,
    )
    return *counts, failed, is_kept, *shares


def test_repetition_metrics_match_reference(spark):
    rng = random.Random(1)
    tokens = ["a", "b", "é#", "a", "abcdefgh", "abcdefghi", "abcdefghj"]
    texts = [*EDGE_CASE_TEXTS, random_text(rng, 120_000), "a a a", "a a a a"]
    texts += [
        "".join(
            rng.choice(tokens) + rng.choice("  \n\t") for _ in range(rng.randrange(90))
        )
        for _ in range(150)
    ]
    for length in range(1, 40):
        repeated_phrase = random_text(rng, length)
        texts.append(
            rng.choice(" \n").join(
                [repeated_phrase, random_text(rng, 60), repeated_phrase]
            )
        )
    profiles = documents(spark, texts).select(
        "doc_id", repetition_profile(col("text")).alias("profile")
    )
    expected = [(doc_id, *reference_profile(text)) for doc_id, text in enumerate(texts)]
    assert_rows_equal(profiles.select("doc_id", "profile.*"), expected)
    assert {row[6:8] for row in expected} == {
        (True, False),
        (False, False),
        (False, True),
    }


def test_filter_preserves_input_columns_and_does_not_shuffle(spark):
    clean = random_text(random.Random(2), 50)
    docs = with_colliding_columns(
        documents(spark, [clean, clean, f"{clean} " * 3, None], [None, None, 2, 3]),
        "kept",
        "n_words",
    )
    assert_rows_equal(drop_repetitive(docs), docs.where(isnull("doc_id")))
    assert drop_repetitive(documents(spark, [])).isEmpty()
    assert "Exchange" not in physical_plan(drop_repetitive(spark.range(9).toDF("text")))


def test_filter_allows_repetition_up_to_free_chars(spark):
    def make_page(notice, occurrences):
        return "\n".join(
            [notice, *(f"w{i}" for i in range(80)), *[notice] * (occurrences - 1)]
        )

    notice = " ".join(f"notice{i:04d}" for i in range(12))
    docs = documents(
        spark, [make_page(notice, 2), make_page(notice + ".", 2), make_page(notice, 3)]
    )
    assert_rows_equal(drop_repetitive(docs).select("doc_id"), [(0,)])
    assert drop_repetitive(docs, RepetitionLimits(free_chars=0)).isEmpty()


def test_sorts_hashes_that_differ_only_in_low_bits():
    hashes = np.random.default_rng(3).integers(0, 50, 1000).astype(np.uint64)
    assert sort_hashes(hashes)[1].tolist() == np.argsort(hashes, kind="stable").tolist()
