"""Test token counts against the tokenizer libraries, and incremental totals against a full recompute."""

from __future__ import annotations

import random

import pytest
import sentencepiece
from tokenizers import Tokenizer

from creditloom.llm.bpe import tokenizer_path
from creditloom.llm.token_counts import count_tokens, tokenizer_version
from creditloom.llm.token_rollup import (
    TokenRollup,
    deletion_deltas,
    inserted,
    revision_deltas,
)
from creditloom.storage import files
from creditloom.storage.workspace import create_local_df
from tests.brute_force import group_rows
from tests.comparison import SPARK_JOB_ERRORS, assert_rows_equal
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    with_colliding_columns,
)


def counts(spark, rows):
    return create_local_df(
        spark, rows, "source string, lang string, tokenizer string, n_tokens long"
    )


def test_token_counts_match_reference_tokenizers(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(random.Random(1), 500),
        "it's <|endoftext|>  42\n\n",
    ]
    paths = [
        tokenizer_path(name)
        for name in (
            "byte_bpe_50k.tiktoken",
            "byte_bpe_50k.json",
            "piece_bpe_32k.model",
        )
    ]
    byte_bpe = Tokenizer.from_file(paths[1])
    sentencepiece_bpe = sentencepiece.SentencePieceProcessor(model_file=paths[2])
    byte_bpe.encode_special_tokens = True
    expected = [
        (
            doc_id,
            "web",
            None,
            tokenizer_version(path),
            len(tokenizer.encode(text or "")),
        )
        for path, tokenizer in zip(paths, (byte_bpe, byte_bpe, sentencepiece_bpe))
        for doc_id, text in enumerate(texts)
    ]
    assert_rows_equal(
        count_tokens(
            with_colliding_columns(documents(spark, texts), "tokenizer", "n_tokens"),
            paths,
        ),
        expected,
    )
    assert count_tokens(documents(spark, []), paths[:1]).isEmpty()


def test_rollup_applies_inserts_deletes_and_updates_idempotently(spark, tmp_path):
    rng, corpus, batches = random.Random(2), [], []

    def generate_rows(count):
        return [
            (
                rng.choice("ab"),
                rng.choice(["en", None]),
                "v1",
                rng.choice([None, 5, 2**33]),
            )
            for _ in range(count)
        ]

    for batch in range(4):
        rng.shuffle(corpus)
        deleted_rows, before_update, new_rows = (
            corpus[:3],
            corpus[3:6],
            generate_rows(8),
        )
        after_update = generate_rows(len(before_update))
        corpus = [*corpus[6:], *after_update, *new_rows]
        changes = [
            counts(spark, rows)
            for rows in (new_rows, deleted_rows, before_update, after_update)
        ]
        batches.append(
            [
                inserted(changes[0]),
                deletion_deltas(changes[1]),
                revision_deltas(*changes[2:]),
            ]
        )
        rollup = TokenRollup(spark, str(tmp_path))
        assert [
            rollup.commit(batch_id, *deltas) for batch_id, deltas in enumerate(batches)
        ] == [False] * batch + [True]
        groups = group_rows(corpus, lambda row: row[:3]).items()
        assert_rows_equal(
            rollup.totals(),
            [
                (*key, len(rows), sum(row[3] or 0 for row in rows))
                for key, rows in groups
            ],
        )
    assert (
        rollup.commit("everything", deletion_deltas(counts(spark, corpus)))
        and rollup.totals().isEmpty()
    )


def test_failed_or_interrupted_batch_has_no_effect_and_can_be_retried(
    spark, tmp_path, monkeypatch
):
    rollup = TokenRollup(spark, str(tmp_path))
    counts_df = counts(spark, [("a", "en", "v1", 9)])
    with pytest.raises(SPARK_JOB_ERRORS, match="doesn't match the totals"):
        rollup.commit("first", deletion_deltas(counts_df))

    def interrupt_before_commit(session, path, create_marker=files.create_marker):
        if path.endswith("_FINISHED"):
            raise InterruptedError(path)
        create_marker(session, path)

    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(files, "create_marker", interrupt_before_commit)
        rollup.commit("first", inserted(counts_df))
    assert list(tmp_path.glob("v*/*.parquet")) and rollup.totals().isEmpty()
    rollup = TokenRollup(spark, str(tmp_path))
    assert rollup.commit("first", inserted(counts_df)) and rollup.commit("empty")
    assert_rows_equal(rollup.totals(), [("a", "en", "v1", 1, 9)])
