"""Features from instalment payments on this lender's own loans."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, when

from creditloom.functions.aggregates import row_count, total
from creditloom.operators.aggregates import numeric_means, roll_up, drop_null_keys
from creditloom.operators.columns import records, rename_columns
from creditloom.sources.schemas import APPLICANT_ID, PREV_LOAN_ID

INSTALMENT_PREFIX = "inst_"


def instalment_features(payments: DataFrame) -> DataFrame:
    """Aggregate batch or streaming payments per applicant into row count, means, unpaid amount and days paid early.

    Day columns are converted to absolute offsets from the current application. An unpaid
    instalment contributes to the due amount and due day totals, but not to the payment totals.
    """
    payments = payments.withColumns(
        {name: F.abs(name) for name in ("days_instalment", "days_entry_payment")}
    )
    agg_exprs = {
        "row_count": row_count(),
        **numeric_means(payments, exclude=[APPLICANT_ID, PREV_LOAN_ID]),
        "diff_instalment_payment": total("amt_instalment") - total("amt_payment"),
        "diff_instalment_payment_date": total("days_entry_payment")
        - total("days_instalment"),
    }
    return rename_columns(
        roll_up(payments, [APPLICANT_ID], agg_exprs),
        prefix=INSTALMENT_PREFIX,
        keys=[APPLICANT_ID],
    )


def _aggregates_as_of(day: int) -> dict[str, Column]:
    is_due = col("days_instalment") <= day
    is_paid = is_due & (col("days_entry_payment") <= day)
    amt_due = total(when(is_due, col("amt_instalment")))
    amt_paid = total(when(is_paid, col("amt_payment")))
    return {
        "as_of_day": lit(day),
        "due_rows": count_if(is_due),
        "paid_rows": count_if(is_paid),
        "amt_due": amt_due,
        "amt_paid": amt_paid,
        "diff_instalment_payment": amt_due - amt_paid,
    }


def shortfall_as_of(payments: DataFrame, as_of_days: Sequence[int]) -> DataFrame:
    """Compute point-in-time due and paid totals per applicant for each as-of day, excluding later events.

    All days are computed in one aggregation, so the payments are neither replicated nor scanned twice.
    """
    snapshots_df = (
        drop_null_keys(payments, [APPLICANT_ID])
        .groupBy(APPLICANT_ID)
        .agg(records([_aggregates_as_of(day) for day in as_of_days]))
    )
    return snapshots_df.where(col("due_rows") > 0).select(
        "as_of_day", *snapshots_df.drop("as_of_day").columns
    )
