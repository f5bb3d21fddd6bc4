"""Test the prefix-filtered Jaccard similarity join against a brute-force all-pairs comparison."""

from __future__ import annotations

import random
from dataclasses import replace
from itertools import combinations

import pytest

from creditloom.llm.components import connected_components
from creditloom.llm.jaccard import ShingleSets, drop_near_duplicates
from creditloom.storage.workspace import create_local_df
from tests.comparison import assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_colliding_columns,
    words,
)


def shingles(text, width):
    tokens = (text or "").encode().lower().split()
    return frozenset(
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    )


def reference_similar_pairs(sets, percent):
    pairs = (
        (a, b, len(left & right), len(left | right))
        for (a, left), (b, right) in combinations(enumerate(sets), 2)
    )
    return [
        (a, b, overlap / union)
        for a, b, overlap, union in pairs
        if overlap and 100 * overlap >= percent * union
    ]


def reference_connected_components(num_nodes, edges):
    labels = list(range(num_nodes))
    for a, b, *_ in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = [low if label == high else label for label in labels]
    return labels


def make_near_duplicates(rng):
    """Repeatedly copy texts with a few words replaced, inserted or deleted, so many pairs fall near the threshold."""
    texts = [words(rng, rng.randrange(6, 110)) for _ in range(8)]
    for _ in range(220):
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(variant) + 1)
            variant[pos : pos + rng.randrange(3)] = words(rng, rng.randrange(3))
        texts.append(variant)
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\tb\n",
        "b a",
        "É x",
        "é x",
    ]
    return rng.sample(texts, len(texts))


@pytest.mark.parametrize(("width", "percent"), [(5, 80), (2, 55)])
def test_components_and_edges_match_brute_force(spark, width, percent):
    texts = make_near_duplicates(random.Random(width))
    sets = [shingles(text, width) for text in texts]
    edges = reference_similar_pairs(sets, percent)
    corpus = replace(
        ShingleSets.of(documents(spark, texts), width, percent, chunk_bytes=20_000),
        tile_sets=7,
    )
    assert_rows_equal(
        corpus.components(),
        zip(
            range(len(sets)),
            map(len, sets),
            reference_connected_components(len(sets), edges),
        ),
    )

    canonical_ids = [
        sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(sets)
    ]
    assert_rows_equal(corpus.membership().drop("n_shingles"), enumerate(canonical_ids))
    assert_rows_equal(
        corpus.links(),
        [
            edge
            for edge in edges
            if edge[0] in canonical_ids and edge[1] in canonical_ids
        ],
    )


def test_large_near_duplicate_cluster_is_verified_in_linear_time(spark, monkeypatch):
    rng = random.Random(4)
    verified_pairs = []
    original_verify = ShingleSets._verified
    base = words(rng, 150)
    positions = (rng.randrange(150) for _ in range(1500))
    texts = [
        " ".join([*base[:pos], f"own{doc_id}", *base[pos + 1 :]])
        for doc_id, pos in enumerate(positions)
    ]

    def verify_spy(corpus, pairs_df):
        verified_pairs.extend(pairs_df.select("low", "high").collect())
        return original_verify(corpus, pairs_df)

    monkeypatch.setattr(ShingleSets, "_verified", verify_spy)
    assert_rows_equal(
        ShingleSets.of(documents(spark, texts))
        .components()
        .groupBy("component_id")
        .count(),
        [(0, 1500)],
    )
    assert len(set(verified_pairs)) == len(verified_pairs) < 2 * len(texts)


def test_deduplication_keeps_one_document_per_cluster_with_all_columns(spark):
    text = random_text(random.Random(5), 80)
    at_threshold = ["a b c d e f g h i", "a b c d e f g h"]
    below_threshold = ["k l m n o p q r", "k l m n o p q"]
    ids = [-7, -7, 2**40, None, 4, 5, 6, 7, 8, 9]
    docs_df = documents(
        spark,
        [text, text, text + " more", text, None, None, *at_threshold, *below_threshold],
        ids,
    )
    docs_df = with_colliding_columns(
        docs_df, "component_id", "n_shingles", "shared", "set", "document"
    )
    assert_rows_equal(
        drop_near_duplicates(docs_df),
        docs_df.where(f"doc_id IS NULL OR doc_id NOT IN ({2**40}, 7)").distinct(),
    )


def test_duplicate_doc_id_combines_edges_from_all_its_texts(spark):
    text = " ".join(f"w{i}" for i in range(44))
    texts = [f"{text} a b c d e f g h i j", f"{text} k", f"{text} l m n o p"]
    components_df = ShingleSets.of(
        documents(spark, texts, [1, 1, 2]).coalesce(1)
    ).components()
    assert_rows_equal(components_df, [(1, 50, 1), (1, 41, 1), (2, 45, 1)])


def test_empty_input_has_no_components(spark):
    assert ShingleSets.of(documents(spark, [])).components().isEmpty()


def test_chain_and_star_components_are_labelled_with_min_node_id(spark):
    nodes = random.Random(6).sample(range(90), 90)
    edges = [
        *zip(nodes[:40], nodes[1:41]),
        *((nodes[41], leaf) for leaf in nodes[42:80]),
        (nodes[85], nodes[85]),
    ]
    labels_df = connected_components(
        create_local_df(spark, [*edges, *edges, (3, None)], "a long, b long")
    )
    assert_rows_equal(
        labels_df,
        [
            pair
            for pair in enumerate(reference_connected_components(90, edges))
            if pair[0] != pair[1]
        ],
    )
