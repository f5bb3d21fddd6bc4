"""Features from the monthly snapshots of this lender's own loans and cards."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    isnotnull,
    lit,
    try_divide,
    when,
)

from creditloom.features.vocabulary import (
    CARD_PREFIXES,
    POS_CASH_PREFIXES,
    share_features,
)
from creditloom.functions.aggregates import nonzero_count, row_count, total
from creditloom.functions.names import column, quoted
from creditloom.functions.scalars import ratio, to_whole_units
from creditloom.operators.aggregates import numeric_means, roll_up, two_level_agg
from creditloom.operators.columns import columns_of_type, rename_columns
from creditloom.operators.encoding import Categories
from creditloom.sources.schemas import APPLICANT_ID, PREV_LOAN_ID

CARD_PREFIX = "cc_bal_"


def pos_cash_features(
    snapshots: DataFrame, categories: Categories | None = None
) -> DataFrame:
    """Aggregate point-of-sale and cash loan snapshots per applicant: row count, means and contract status shares.

    ``ratio_pay_topay`` is total instalments divided by remaining instalments. ``dpd_count`` is the average
    number of overdue months per loan.
    """
    aggs = {
        "row_count": row_count(),
        **numeric_means(snapshots, exclude=[APPLICANT_ID, PREV_LOAN_ID]),
        "ratio_pay_topay": ratio(
            total("cnt_instalment"), total("cnt_instalment_future")
        ),
        "dpd_count": ratio(
            nonzero_count("sk_dpd"), count_distinct(PREV_LOAN_ID), on_zero="null"
        ),
        "avg_dpd": avg("sk_dpd"),
        "avg_dpd_def": avg("sk_dpd_def"),
    }
    return share_features(
        snapshots, APPLICANT_ID, POS_CASH_PREFIXES, categories, taken=aggs
    ).roll_up(aggs)


def missed_minimum_payment() -> Column:
    """Return whether the monthly card payment is below the minimum due, or null if either amount is null."""
    return col("amt_payment_current") < col("amt_inst_min_regularity")


def card_count_aggregates() -> dict[str, Column]:
    """Return the per-card count aggregates, keyed by output column name."""
    return {
        "months": row_count(),
        "instalments_paid": F.max("cnt_instalment_mature_cum"),
        "overdue_months": nonzero_count("sk_dpd"),
        "missed_months": count_if(missed_minimum_payment()),
    }


def card_conduct() -> dict[str, Column]:
    """Return the per-applicant repayment aggregates, computed over the output of ``card_count_aggregates``."""
    month_count = F.sum("months")
    card_count = row_count()
    return {
        "row_count": month_count,
        "installments_per_loan": to_whole_units(total("instalments_paid") / card_count),
        "dpd_count": F.sum("overdue_months") / card_count,
        "percentage_missed_payments": F.sum("missed_months") * 100 / month_count,
    }


def card_features(
    snapshots: DataFrame, categories: Categories | None = None
) -> DataFrame:
    """Aggregate per card holder: repayment metrics, means, cash percentage of drawings and contract status shares.

    The table is scanned once. Sums and counts are computed per card and only divided at the applicant level,
    so means and shares weight each monthly snapshot equally rather than each card.
    """
    card_aggs = card_count_aggregates()
    applicant_aggs = card_conduct()
    for name in columns_of_type(
        snapshots, "numeric", exclude=[APPLICANT_ID, PREV_LOAN_ID]
    ):
        card_aggs[f"sum_{name}"] = F.sum(column(name).cast("double"))
        card_aggs[f"known_{name}"] = count(quoted(name))
        applicant_aggs[name] = try_divide(
            F.sum(quoted(f"sum_{name}")), F.sum(quoted(f"known_{name}"))
        )
    applicant_aggs["avg_dpd"] = applicant_aggs["sk_dpd"]
    atm_drawings = total("sum_amt_drawings_atm_current")
    total_drawings = total("sum_amt_drawings_current")
    applicant_aggs["cash_card_ratio"] = ratio(atm_drawings, total_drawings) * 100

    status_shares = share_features(
        snapshots, APPLICANT_ID, CARD_PREFIXES, categories, taken=applicant_aggs
    )
    for name, condition in status_shares.conditions().items():
        card_aggs[name] = count_if(condition)
        applicant_aggs[name] = try_divide(
            F.sum(quoted(name)), applicant_aggs["row_count"]
        )

    features = status_shares.complete(
        two_level_agg(snapshots, APPLICANT_ID, PREV_LOAN_ID, card_aggs, applicant_aggs)
    )
    return rename_columns(features, prefix=CARD_PREFIX, keys=[APPLICANT_ID])


def recency_weighted_means(snapshots: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Compute weighted means of each applicant's past snapshots, giving a row from n months ago weight 1/n."""
    weight = try_divide(lit(-1), "months_balance")
    means = {
        name: try_divide(
            F.sum(column(name) * weight), F.sum(when(isnotnull(quoted(name)), weight))
        )
        for name in cols
    }
    return roll_up(
        snapshots.where(col("months_balance") < 0),
        [APPLICANT_ID],
        {"row_count": row_count(), **means},
    )
