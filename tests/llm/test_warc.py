"""Test that WARC archives preserve every page byte for byte and the merged index matches an in-memory sort."""

from __future__ import annotations

import base64
import gzip
import hashlib
import random
from datetime import datetime, timedelta, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import col, spark_partition_id

from creditloom.llm.capture_index import build_capture_index, loser_tree_merge, url_key
from creditloom.llm.warc import read_archives, write_archives
from creditloom.storage.workspace import create_local_df
from tests.brute_force import group_rows
from tests.comparison import SPARK_JOB_ERRORS, assert_rows_equal
from tests.llm.samples import EDGE_CASE_TEXTS, with_colliding_columns

PAGE_SCHEMA = "page_id long, url string, html string, captured_at timestamp"
HOT_URL = "http://hot.example/"


def reference_records(pages):
    """Yield (page_id, payload_bytes, payload_digest, record_type, refers_to) for each (page_id, html) pair."""
    for payload, group in group_rows(
        pages, lambda page: (page[1] or "").encode()
    ).items():
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        max_page_id = max(page[0] for page in group)
        for page_id, _ in group:
            yield page_id, len(payload), digest, *(
                ("response", None)
                if page_id == max_page_id
                else ("revisit", max_page_id)
            )


@pytest.fixture(scope="module")
def pages():
    rng = random.Random(1)
    start = datetime(2020, 1, 1, tzinfo=timezone.utc)
    # Synthetic test data: one payload and one URL attempt WARC header injection.
    bodies = [
        *EDGE_CASE_TEXTS,
        "\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n",
        *(f"<p>{i}" for i in range(60)),
    ]
    urls = [
        None,
        "no url",
        "http://a.example/\r\nWARC-Type: x",
        "https://WWW.b.example/é",
        "http://b.example/é#x",
    ]
    timestamps = [
        None,
        *(start + timedelta(hours=hours, microseconds=1) for hours in range(20)),
    ]
    return [
        (
            page_id,
            rng.choice(urls + [HOT_URL] * 4),
            rng.choice(bodies),
            rng.choice(timestamps),
        )
        for page_id in range(300)
    ]


@pytest.fixture(scope="module")
def archives(spark, pages, tmp_path_factory):
    pages_df = with_colliding_columns(
        create_local_df(spark, pages, PAGE_SCHEMA).repartition(3),
        "payload",
        "content",
        "revisits",
    )
    return write_archives(
        pages_df,
        str(tmp_path_factory.mktemp("crawl") / "new folder"),
        archive_bytes=15_000,
    )


def test_highest_page_id_per_payload_is_the_response_record(archives, pages):
    records = read_archives(archives).collect()
    summary = [
        (
            row.page_id,
            row.payload_bytes,
            row.payload_digest,
            row.record_type,
            row.refers_to,
        )
        for row in records
    ]
    assert_rows_equal(
        summary, reference_records([(page[0], page[2]) for page in pages])
    )
    payloads = {row.page_id: row.payload for row in records}
    for row in records:
        assert (
            payloads[row.refers_to or row.page_id]
            == (pages[row.page_id][2] or "").encode()
        )
        assert row.captured_at.timestamp() == (
            pages[row.page_id][3].timestamp() if pages[row.page_id][3] else 0
        )
        gzip_member = Path(row.archive.removeprefix("file:")).read_bytes()[
            row.offset : row.offset + row.length
        ]
        assert gzip.decompress(gzip_member).startswith(
            f"WARC/1.1\r\nWARC-Type: {row.record_type}\r\n".encode()
        )
    assert len({row.archive for row in records}) > 3


def test_index_is_sorted_and_numbers_captures_across_range_partitions(archives):
    captures = with_colliding_columns(
        read_archives(archives, with_payloads=False), "url_key", "capture", "position"
    )
    index = (
        build_capture_index(captures, range_captures=25)
        .withColumn("task", spark_partition_id())
        .collect()
    )
    assert len(index) == 300
    assert index == sorted(
        index, key=lambda row: (row.url_key, row.captured_at, row.archive, row.offset)
    )
    assert index == sorted(index, key=lambda row: row.index_order)
    histories = group_rows(index, lambda row: row.url_key)
    for history in histories.values():
        digests = [None, *(row.payload_digest for row in history)]
        expected = [
            (i, len(history), digests[i] != digests[i - 1])
            for i in range(1, len(digests))
        ]
        assert [
            (row.capture_no, row.n_captures, row.changed) for row in history
        ] == expected
    assert (
        len(histories) == 5
        and len({row.task for row in histories["example,hot)/"]}) > 3
    )


@pytest.mark.parametrize("count", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_any_number_of_runs(count):
    rng = random.Random(count)
    runs = [sorted(rng.choices(range(20), k=rng.randrange(12))) for _ in range(count)]
    assert list(loser_tree_merge(runs)) == sorted(
        entry for run in runs for entry in run
    )


def test_url_key_canonicalizes_urls(spark):
    keys = {
        "http://me@www.A.org:80/b?y&x#z": "org,a)/b?x&y",
        "https://a.org:8443": "org,a:8443)/",
        "x": "x",
        None: "",
    }
    assert_rows_equal(
        create_local_df(spark, zip(keys), "url string").select(
            "url", url_key(col("url"))
        ),
        keys.items(),
    )


def test_handles_null_ids_duplicate_rows_and_empty_tables(spark, tmp_path):
    rows = [
        (None, None, "a", None),
        (None, None, "b", None),
        (2, None, "b", None),
        (2, None, "b", None),
    ]
    records = read_archives(
        write_archives(create_local_df(spark, rows, PAGE_SCHEMA), str(tmp_path / "odd"))
    )
    expected = [
        (None, "response", None),
        (None, "revisit", 2),
        (2, "response", None),
        (2, "response", None),
    ]
    assert_rows_equal(records.select("page_id", "record_type", "refers_to"), expected)
    empty_archives = write_archives(
        create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path / "empty")
    )
    assert build_capture_index(
        read_archives(empty_archives, with_payloads=False)
    ).isEmpty()


def test_rerun_writes_identical_files_regardless_of_row_order(spark, pages, tmp_path):
    def write_and_read_files(rows, output_dir):
        write_archives(
            create_local_df(spark, rows, PAGE_SCHEMA),
            str(output_dir),
            archive_bytes=15_000,
        )
        return {file.name: file.read_bytes() for file in output_dir.iterdir()}

    first_run = write_and_read_files(pages, tmp_path / "first")
    assert (
        len(first_run) > 1
        and write_and_read_files(pages[::-1], tmp_path / "again") == first_run
    )


def test_rejects_truncated_archive_and_non_empty_output_dir(spark, archives, tmp_path):
    truncated_path = tmp_path / "cut.warc.gz"
    truncated_path.write_bytes(
        Path(archives.first().archive.removeprefix("file:")).read_bytes()[:-5]
    )
    with pytest.raises(SPARK_JOB_ERRORS, match="ends inside the record"):
        read_archives(
            create_local_df(spark, [(str(truncated_path),)], "archive string")
        ).collect()
    with pytest.raises(FileExistsError):
        write_archives(create_local_df(spark, [], PAGE_SCHEMA), str(tmp_path))
