"""Check that streaming results match batch results, regardless of micro-batch boundaries or replayed batches."""

from __future__ import annotations

from collections import Counter
from datetime import timezone

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from creditloom.features.build import FeatureBuilder
from creditloom.features.bureau import portfolio_features
from creditloom.features.instalments import instalment_features
from creditloom.features.snapshots import card_conduct, card_features
from creditloom.features.updates import latest_reports
from creditloom.sources.tables import SourceTables
from creditloom.storage.keyed import KeyedTable
from creditloom.storage.versioned import AppendTable
from creditloom.storage.workspace import materialize
from creditloom.streaming import applications, histories
from creditloom.streaming.runner import read_table_stream
from tests import awkward_tables
from tests.brute_force import group_rows, known, load
from tests.comparison import assert_rows_equal, physical_plan


@pytest.fixture
def tables(spark, awkward_dir):
    return SourceTables(spark, awkward_dir)


@pytest.fixture
def run_with_a_crash(spark, tmp_path, monkeypatch):
    """Return a runner that streams a table in three micro-batches, with one crash and restart.

    The query fails after the second batch is written but before it is committed to the checkpoint.
    """

    def run(table_name, start_job, table_class=KeyedTable, method_name="upsert"):
        source_table = awkward_tables.build()[table_name]
        landing_dir = tmp_path / "landing"
        landing_dir.mkdir()
        for index, chunk in enumerate(
            [
                source_table.slice(0, 10),
                source_table.slice(10, 15),
                source_table.slice(25),
            ]
        ):
            pq.write_table(chunk, landing_dir / f"{index}.parquet")
        stream_df = read_table_stream(
            spark, str(landing_dir), table_name, files_per_batch=1
        )
        original_write = getattr(table_class, method_name)
        write_counts = Counter()

        def write_then_crash(table, *args):
            result = original_write(table, *args)
            write_counts[table.path] += 1
            if write_counts[table.path] == 2:
                raise ConnectionError("lost")
            return result

        with monkeypatch.context() as patcher, pytest.raises(
            StreamingQueryException, match="lost"
        ):
            patcher.setattr(table_class, method_name, write_then_crash)
            start_job(stream_df, folder=str(tmp_path)).finish()
        return start_job(stream_df, folder=str(tmp_path)).finish()

    return run


def test_latest_reports_match_batch(tables, run_with_a_crash):
    streamed_df = run_with_a_crash("bureau_updates", histories.track_latest_reports)
    assert_rows_equal(streamed_df, latest_reports(tables["bureau_updates"]))


def test_daily_reports_group_by_utc_date_regardless_of_session_time_zone(
    spark, awkward_dir, run_with_a_crash
):
    reports = {
        row["update_id"]: row
        for row in load(awkward_dir, "bureau_updates")
        if row["reported_at"]
    }
    expected = []
    for day, rows in group_rows(
        reports.values(), lambda row: row["reported_at"].astimezone(timezone.utc).date()
    ).items():
        debts = known(rows, "amt_credit_sum_debt")
        expected.append(
            (
                day,
                len(rows),
                sum(debt > 0 for debt in debts),
                len(rows) - len(debts),
                float(sum(debts)),
            )
        )
    spark.conf.set("spark.sql.session.timeZone", "Pacific/Auckland")
    try:
        assert_rows_equal(
            run_with_a_crash("bureau_updates", histories.track_daily_reports), expected
        )
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_instalment_features_match_batch(tables, run_with_a_crash):
    streamed_df = run_with_a_crash(
        "installments_payments", histories.track_instalment_features
    )
    assert_rows_equal(streamed_df, instalment_features(tables["installments_payments"]))


def test_card_conduct_matches_batch(tables, run_with_a_crash):
    streamed_df = run_with_a_crash("credit_card_balance", histories.track_card_conduct)
    batch_df = card_features(tables["credit_card_balance"], categories={})
    assert_rows_equal(
        streamed_df.drop("cards"),
        batch_df.select("sk_id_curr", *(f"cc_bal_{name}" for name in card_conduct())),
    )


def test_applications_are_appended_exactly_once(
    tables, run_with_a_crash, tmp_path, monkeypatch
):
    monkeypatch.setattr(applications, "_NAMED_APPLICANTS", 12)
    preparation = FeatureBuilder(tables, str(tmp_path / "features")).preparation()
    portfolio_df = portfolio_features(tables["bureau"])

    def start_job(stream_df, folder):
        return applications.prepare_applications(
            stream_df, preparation, {"bureau": portfolio_df}, folder
        )

    batch_df = preparation.as_if_labelled(tables["application_test"]).join(
        portfolio_df, "sk_id_curr", "left"
    )
    assert_rows_equal(
        run_with_a_crash("application_test", start_job, AppendTable, "append"), batch_df
    )


def test_history_filter_avoids_shuffle_when_batch_is_too_large_to_broadcast(
    spark, as_if_large
):
    history_df = materialize(
        spark.range(6_000).selectExpr("id AS sk_id_curr", "id / 2 AS debt")
    )
    batch_df = spark.range(1_000, 4_000).toDF("sk_id_curr")
    filtered_df = applications._filter_histories_to_batch(
        batch_df, {"bureau": history_df}
    )["bureau"]
    assert "Exchange" not in physical_plan(filtered_df)
    assert_rows_equal(
        filtered_df,
        [(applicant_id, applicant_id / 2) for applicant_id in range(1_000, 4_000)],
    )


def test_stream_preserves_session_config_and_starts_on_empty_directory(spark, tmp_path):
    original_conf = spark.conf.getAll
    (tmp_path / "landing").mkdir()
    stream_df = read_table_stream(spark, str(tmp_path / "landing"), "bureau_updates")
    job = histories.track_latest_reports(
        stream_df, str(tmp_path), interval="100 milliseconds"
    )
    try:
        assert spark.conf.getAll == original_conf
        pq.write_table(
            awkward_tables.build()["bureau_updates"].slice(0, 1),
            tmp_path / "report.parquet",
        )
        (tmp_path / "landing" / "report.parquet").hardlink_to(
            tmp_path / "report.parquet"
        )
        job.query.processAllAvailable()
        assert job.table.read().count() == 1
    finally:
        job.query.stop()
