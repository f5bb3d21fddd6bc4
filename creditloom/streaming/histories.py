"""Streaming jobs over the credit history tables. None uses a watermark, so late data is never dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    date_from_unix_date,
    floor,
    spark_partition_id,
    unix_seconds,
)

from creditloom.features.instalments import instalment_features
from creditloom.features.snapshots import card_conduct, card_count_aggregates
from creditloom.features.updates import latest_reports
from creditloom.functions.aggregates import row_count, total
from creditloom.operators.aggregates import roll_up, drop_null_keys
from creditloom.operators.joins import LookupTable
from creditloom.sources.schemas import APPLICANT_ID, BUREAU_LOAN_ID, PREV_LOAN_ID
from creditloom.storage.keyed import KeyedTable
from creditloom.streaming.runner import StreamJob, start_upsert_stream, start

_SECONDS_PER_DAY = 86_400


def track_latest_reports(
    reports: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain the latest bureau report per loan; a late-arriving older report never overwrites it."""
    return start_upsert_stream(
        latest_reports(reports), BUREAU_LOAN_ID, folder, interval
    )


def _deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Deduplicate a stream by key, first within each input partition and then globally.

    The first pass reduces skew: ``dropDuplicates`` alone shuffles all duplicates of a key to one task.
    """
    partition_deduped = stream.withColumn(
        "_origin", spark_partition_id()
    ).dropDuplicates([key, "_origin"])
    return partition_deduped.drop("_origin").dropDuplicates([key])


def track_daily_reports(
    reports: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Aggregate bureau report counts and debt by UTC report date, deduplicating resent reports."""
    day = date_from_unix_date(
        floor(unix_seconds("reported_at") / _SECONDS_PER_DAY).cast("int")
    )
    debt = col("amt_credit_sum_debt")
    dated_reports = drop_null_keys(reports, ["reported_at"]).select(
        "update_id", day.alias("report_day"), debt
    )
    aggregates = {
        "reports": row_count(),
        "with_debt": count_if(debt > 0),
        "missing_debt": count_if(debt.isNull()),
        "reported_debt": total(debt),
    }
    daily_totals = roll_up(
        _deduplicate_stream(dated_reports, "update_id"), ["report_day"], aggregates
    )
    return start_upsert_stream(daily_totals, "report_day", folder, interval)


def track_instalment_features(
    payments: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain payment features per applicant, matching a batch run over all payments received so far."""
    return start_upsert_stream(
        instalment_features(payments), APPLICANT_ID, folder, interval
    )


def track_card_conduct(
    snapshots: DataFrame, folder: str, interval: str | None = None
) -> StreamJob:
    """Maintain each applicant's card count and card conduct features.

    Streaming state is keyed by card, so entries stay small even for applicants with many cards.
    Changed cards are upserted into a separate table. The affected applicants are then re-aggregated
    from the buckets that contain their cards.
    """
    spark = snapshots.sparkSession
    cards = KeyedTable(spark, f"{folder}/cards", [APPLICANT_ID, PREV_LOAN_ID])
    applicants = KeyedTable(spark, f"{folder}/table", [APPLICANT_ID])

    def upsert_batch(changed_cards: DataFrame, _: int) -> None:
        changed_ids = cards.upsert(changed_cards).select(APPLICANT_ID).distinct()
        applicant_cards = LookupTable.of(changed_ids, [APPLICANT_ID]).join(
            cards.read(around=changed_ids), how="left_semi"
        )
        applicants.upsert(
            roll_up(
                applicant_cards,
                [APPLICANT_ID],
                {"cards": row_count(), **card_conduct()},
            )
        )

    per_card = roll_up(snapshots, [APPLICANT_ID, PREV_LOAN_ID], card_count_aggregates())
    return StreamJob(start(per_card, upsert_batch, folder, interval), applicants)
