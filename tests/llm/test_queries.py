"""Integration tests for the LLM operators and corpus pipeline on the full sample tables."""

from __future__ import annotations

import hashlib
import random
import zlib

import pytest
from tokenizers import Tokenizer

import corpus_pipeline
from creditloom.llm import queries
from creditloom.llm.bpe import tokenizer_path
from creditloom.plans.catalog import sql_for
from creditloom.storage.workspace import create_local_df
from tests.brute_force import load
from tests.comparison import assert_matches_sql, assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_colliding_columns,
)
from tests.llm.test_sharding import assert_shards_balanced
from tests.llm.test_warc import reference_records


@pytest.fixture(scope="module")
def texts(data_dir):
    return {row["doc_id"]: row["text"] or "" for row in load(data_dir, "documents")}


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path(queries.BYTE_BPE_FILE))


@pytest.mark.parametrize(
    "query",
    [
        queries.repetition_verdicts,
        queries.url_verdicts,
        queries.near_duplicate_components,
    ],
)
def test_query_matches_reference_sql(spark, data_dir, query):
    assert_matches_sql(query(spark, data_dir), sql_for(query), data_dir)


def test_every_page_is_archived(spark, data_dir):
    expected = reference_records(
        [(row["page_id"], row["html"]) for row in load(data_dir, "pages")]
    )
    assert_rows_equal(
        [row[:5] for row in queries.archived_pages(spark, data_dir).collect()], expected
    )


def test_flags_contaminated_documents_with_few_false_positives(spark, data_dir, texts):
    items = [row["text"].casefold() for row in load(data_dir, "benchmark")]
    contaminated_ids = {
        doc_id
        for doc_id, text in texts.items()
        if any(map(text.casefold().__contains__, items))
    }
    flags = dict(
        queries.benchmark_leaks(spark, data_dir)
        .select("doc_id", "contaminated")
        .collect()
    )
    assert flags.keys() == texts.keys() and all(map(flags.get, contaminated_ids))
    assert 0 < sum(flags.values()) <= len(contaminated_ids) + len(texts) // 200


def test_quality_classifier_predicts_held_out_labels(spark, data_dir, texts):
    labels = {row["doc_id"]: row["quality"] for row in load(data_dir, "labels")}
    rows = queries.quality_scores(spark, data_dir).collect()
    assert_rows_equal(
        [row[:2] for row in rows],
        [(doc_id, zlib.crc32(b"%d" % doc_id) % 5 == 0) for doc_id in texts],
    )
    correct = [
        row.predicted == labels[row.doc_id]
        for row in rows
        if row.held_out and row.doc_id in labels
    ]
    assert sum(correct) / len(correct) > 0.92


def test_token_digests_match_reference_tokenizer(spark, data_dir, texts, tokenizer):
    def digest(text):
        return hashlib.sha256(text.encode()).hexdigest()

    ids = {doc_id: tokenizer.encode(text).ids for doc_id, text in texts.items()}
    expected = [
        (key, len(ids[key]), digest(",".join(map(str, ids[key]))), digest(text))
        for key, text in texts.items()
    ]
    assert_rows_equal(queries.token_round_trips(spark, data_dir), expected)


def test_shards_contain_each_document_exactly_once(spark, data_dir, texts):
    rows = queries.shuffled_shards(spark, data_dir).collect()
    assert_shards_balanced(rows, queries.SHARDS)
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()))
        for doc_id, text in texts.items()
    ]
    assert_rows_equal([row[:3] for row in rows], expected)


def test_text_changes_iff_document_has_pseudonyms(spark, data_dir, texts):
    rows = queries.pseudonymized_documents(spark, data_dir).collect()
    assert len(rows) == len(texts) and all(
        (row.text != texts[row.doc_id]) == (row.n_pseudonyms > 0) for row in rows
    )
    assert {"email", "phone", "card", "ipv4"} <= {
        span.kind for row in rows for span in row.spans
    }


def test_pipeline_applies_every_stage(spark, tmp_path, tokenizer):
    rng = random.Random(1)
    clean = random_text(rng, 200)
    item = random_text(rng, 30)
    other = random_text(rng, 80)
    # The card number is synthetic test data.
    inputs = [
        clean,
        f"{clean} too",
        f"{random_text(rng, 60)} {item}",
        f"{other} 4111111111111111",
        "buy now " * 60,
    ]
    docs = with_colliding_columns(
        documents(spark, [*inputs, *EDGE_CASE_TEXTS]), "kept", "component_id"
    )
    docs.union(docs).write.parquet(str(tmp_path / "documents.parquet"))
    create_local_df(spark, [(1, item)], "item_id long, text string").write.parquet(
        str(tmp_path / "benchmark.parquet")
    )

    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "token_ids", "n_tokens", "round_trip"]
    first, second = sorted(result.collect())
    assert (first.doc_id, first.text, second.doc_id) == (0, clean, 3)
    assert second.text.startswith(f"{other} 4") and second.text != inputs[3]
    assert all(
        row.token_ids == tokenizer.encode(row.text).ids and row.round_trip
        for row in (first, second)
    )


def test_cli_rerun_does_not_duplicate_documents(
    spark, data_dir, texts, tmp_path, monkeypatch
):
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("pseudonyms", corpus_pipeline.replace_personal_data)],
    )
    for _ in range(2):
        corpus_pipeline.main(
            ["--input", data_dir, "--output", str(tmp_path / "encoded")]
        )
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "encoded")).select("doc_id"), zip(texts)
    )


def test_every_stage_handles_empty_input(spark, data_dir):
    docs = documents(spark, [])
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, data_dir)
        assert result.columns[:5] == docs.columns and result.collect() == []
