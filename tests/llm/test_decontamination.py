"""Test latent retrieval on injected benchmark items, and its components against exact reference computations."""

from __future__ import annotations

import random
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from creditloom.llm.decontamination import (
    LeakRules,
    lcs_length,
    drop_contaminated,
    find_leaks,
)
from creditloom.llm.latent_space import (
    Passages,
    fit_latent_space,
    hash_normalized_words,
)
from creditloom.storage.workspace import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_colliding_columns,
    words,
)


def make_benchmark_df(spark, texts):
    return create_local_df(spark, enumerate(texts), "item_id long, text string")


def pad_with_random_words(rng, passage):
    return " ".join(
        [*words(rng, rng.randrange(70)), *passage, *words(rng, rng.randrange(70))]
    )


def test_bit_parallel_lcs_matches_dynamic_programming():
    rng = random.Random(1)
    for _ in range(300):
        left, right = (rng.choices(range(5), k=rng.randrange(80)) for _ in range(2))
        row = [0] * (len(right) + 1)
        for left_word in left:
            prev_row, row = row, [0]
            for i, right_word in enumerate(right):
                row.append(
                    prev_row[i] + 1
                    if left_word == right_word
                    else max(row[i], prev_row[i + 1])
                )
        assert lcs_length(left, right) == row[-1]


def test_detects_copied_and_edited_items_without_false_positives(spark):
    rng = random.Random(2)
    items = [words(rng, rng.randrange(15, 70)) for _ in range(100)]
    copies = [
        pad_with_random_words(rng, [f"“{word.upper()}”," for word in item])
        for item in items
    ]
    paraphrased = (
        [random_text(rng, 1) if i % 5 == 2 else word for i, word in enumerate(item)]
        for item in items
    )
    edited = [pad_with_random_words(rng, item) for item in paraphrased]
    reordered = [
        pad_with_random_words(rng, item[::-1]) for item in items if len(item) > 30
    ]
    texts = [
        *copies,
        *edited,
        *reordered,
        *(random_text(rng, 300) for _ in range(300)),
        *EDGE_CASE_TEXTS,
    ]
    leaks_df = find_leaks(
        documents(spark, texts),
        make_benchmark_df(spark, map(" ".join, items)),
        block_characters=20_000,
    )
    detected = [(row.doc_id, row.item_id) for row in leaks_df.collect()]
    injected = [(doc_id, doc_id % 100) for doc_id in range(200)]
    assert set(injected[:100]) <= set(detected) <= set(injected)
    assert len(set(detected)) == len(detected) >= 195


def test_handles_answers_excerpts_and_short_items(spark):
    rng = random.Random(3)
    question, long, short = (
        [f"{letter}{i}" for i in range(size)]
        for letter, size in zip("qls", (40, 200, 6))
    )
    paraphrased = [word if i % 5 < 3 else "ba" for i, word in enumerate(question)]
    cjk_text = "春夏秋冬東西南北山川草木花鳥風月"
    passages = [
        [*paraphrased, "forty", "two"],
        paraphrased,
        long[50:100],
        short,
        ["too", "short"],
        [f"前{cjk_text}。"],
    ]
    texts = [
        *(pad_with_random_words(rng, passage) for passage in passages),
        f"{random_text(rng, 100_000)} {' '.join(question)}",
    ]
    items = [
        (" ".join(question), "Forty-two"),
        (" ".join(long), None),
        (" ".join(short), ""),
        ("too short", None),
    ]
    rows = [
        (item_id, *item)
        for item_id, item in enumerate([*items, (cjk_text, None), (None, None)])
    ]
    benchmark_df = create_local_df(
        spark, rows * 2, "item_id long, text string, answer string"
    )
    leaks_df = find_leaks(documents(spark, texts), benchmark_df)
    expected = [
        (0, 0, "paraphrase"),
        (2, 1, "excerpt"),
        (3, 2, "copy"),
        (5, 4, "copy"),
        (6, 0, "copy"),
    ]
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "kind"), expected)


@pytest.mark.parametrize(
    ("percent", "kind"), [(50, "paraphrase"), (60, "paraphrase"), (70, "copy")]
)
def test_detects_items_when_only_common_words_remain(spark, percent, kind):
    rng = random.Random(7)
    common_words = [f"common{i}" for i in range(60)]
    items = []
    texts = []
    # Synthetic edits: every rare word is replaced. In the "copy" case, the rare words are the trailing ones.
    for item_id, size in enumerate([10, 20, 30, 40, 60] * 4):
        common_indices = rng.sample(range(size - 4), size * percent // 100 - 4)
        common_indices = (
            range(size * percent // 100)
            if kind == "copy"
            else [*common_indices, *range(size - 4, size)]
        )
        item = [
            word if i in common_indices else f"rare{item_id}x{i}"
            for i, word in enumerate(rng.sample(common_words, size))
        ]
        items.append(" ".join(item))
        texts.append(
            pad_with_random_words(rng, [word.replace("rare", "other") for word in item])
        )
    clean_texts = [
        " ".join(
            f"{word} {random_text(rng, 3)}" for word in rng.sample(common_words, 60)
        )
        for _ in range(100)
    ]
    leaks_df = find_leaks(
        documents(spark, [*texts, *clean_texts]), make_benchmark_df(spark, items)
    )
    assert_rows_equal(
        leaks_df.select("doc_id", "item_id", "kind"),
        [(item_id, item_id, kind) for item_id in range(20)],
    )


def test_detects_long_excerpts_at_any_item_and_document_offset(spark):
    rng = random.Random(9)
    items = [
        [f"{letter}{i}" for i in range(size)] for letter, size in zip("ql", (40, 100))
    ]
    texts, expected = [], []
    for item_id, item in enumerate(items):
        for size, start, prefix_length in product(
            range(19, 27), [*range(12), None], range(12)
        ):
            excerpt = (
                item[-size - 1 : -1] if start is None else item[start : start + size]
            )
            if size >= 20:
                expected.append((len(texts), item_id, "excerpt"))
            texts.append(
                " ".join(
                    [
                        *words(rng, prefix_length),
                        *excerpt,
                        *words(rng, rng.randrange(30)),
                    ]
                )
            )
    leaks_df = find_leaks(
        documents(spark, texts), make_benchmark_df(spark, map(" ".join, items))
    )
    assert_rows_equal(leaks_df.select("doc_id", "item_id", "kind"), expected)


def test_retrieval_matches_exhaustive_search(spark):
    rng = random.Random(8)
    items = [
        words(rng, size) for size in (5, 7, 9, 14, 15, 19, 23, 30, 41, 59, 90, 150)
    ]
    texts = []
    # Synthetic edits: take each item or a suffix of it, then randomly delete and insert words.
    for item in items * 25:
        keep_prob, suffix = (
            rng.uniform(0.4, 1),
            item[rng.choice([0, rng.randrange(len(item))]) :],
        )
        sampled = [word for word in suffix if rng.random() < keep_prob]
        texts.append(
            pad_with_random_words(
                rng,
                [
                    f"{word} {random_text(rng, rng.choice([0, 0, 0, 0, 1, 3]))}"
                    for word in sampled
                ],
            )
        )
    docs_df = documents(spark, texts)
    benchmark_df = make_benchmark_df(spark, map(" ".join, items))
    latent_space = fit_latent_space(docs_df)
    exhaustive_df, *retrieved_dfs = (
        find_leaks(docs_df, benchmark_df, rules, latent_space).select(
            "doc_id", "item_id", "overlap", "kind"
        )
        for rules in (LeakRules(min_cosine=-2), LeakRules(), LeakRules(min_cosine=2))
    )
    assert {row.kind for row in exhaustive_df.collect()} == {
        "copy",
        "paraphrase",
        "excerpt",
    }
    for leaks_df in retrieved_dfs:
        assert_rows_equal(leaks_df, exhaustive_df)


def test_drops_widely_leaked_item_despite_null_and_duplicate_doc_ids(spark):
    rng = random.Random(4)
    item = words(rng, 30)
    clean_texts = [random_text(rng, 90) for _ in range(60)]
    docs_df = documents(
        spark,
        [*(pad_with_random_words(rng, item) for _ in range(60)), *clean_texts],
        [None, 1, 1] * 40,
    )
    docs_df = with_colliding_columns(docs_df, "row", "item_id", "document")
    assert_rows_equal(
        drop_contaminated(docs_df, make_benchmark_df(spark, [" ".join(item)])),
        docs_df.where(docs_df.text.isin(clean_texts)),
    )


@pytest.mark.parametrize(
    ("texts", "items"),
    [([], ["a b c d e f"]), ([None, ""], ["a b c d e f"]), (["a b c"], [])],
)
def test_empty_corpus_or_benchmark_has_no_leaks(spark, texts, items):
    assert find_leaks(
        documents(spark, texts), make_benchmark_df(spark, items)
    ).isEmpty()


def test_sparse_matrix_products_match_dense():
    rng = random.Random(5)
    np_rng = np.random.default_rng(5)
    passages = Passages.of(
        *hash_normalized_words(
            pa.array([random_text(rng, length) for length in (0, 3, 12, 25, 200)])
        )
    )
    weights = np_rng.normal(size=passages.blocks.max() + 1).astype(np.float32)
    dense = np.zeros((len(passages.text), 32))
    for row, block in zip(dense, passages.first_block):
        np.add.at(
            row,
            passages.blocks[block : block + 2] % 32,
            weights[passages.blocks[block : block + 2]],
        )
    projection = np_rng.normal(size=(32, 4)).astype(np.float32)
    total = np.zeros((32, 4))
    passages.add_transposed_times(weights, passages.times(weights, projection), total)
    np.testing.assert_allclose(total, dense.T @ dense @ projection, atol=1e-2)


def test_same_topic_embeddings_are_similar_without_word_overlap(spark):
    rng = random.Random(6)
    topics = [[f"{topic}{i}" for i in range(40)] for topic in "abc"]
    docs_df = documents(
        spark, [" ".join(rng.choices(topic, k=100)) for topic in topics * 30]
    )
    latent_space = fit_latent_space(docs_df, rank=3, power_iterations=1)
    texts = [
        " ".join(topic_words)
        for topic_words in (topics[0][:20], topics[0][20:], topics[1][:20])
    ]
    anchor, same_topic, other_topic = latent_space.embed(
        Passages.of(*hash_normalized_words(pa.array(texts)))
    )
    assert anchor @ same_topic > 0.95 and abs(anchor @ other_topic) < 0.2
