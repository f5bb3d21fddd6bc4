"""Features from the applicant's previous applications with this lender."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_distinct

from creditloom.features.vocabulary import previous_prefixes, share_features
from creditloom.functions.aggregates import row_count, total
from creditloom.functions.scalars import ratio
from creditloom.operators.aggregates import numeric_means, roll_up
from creditloom.operators.encoding import Categories
from creditloom.operators.imputation import fill_constant
from creditloom.sources.schemas import APPLICANT_ID, PREV_LOAN_ID

INSURED = "nflag_insured_on_approval"

# Maps each feature name to the column whose distinct values it counts per applicant.
DISTINCT_COUNT_FEATURES = {
    "loan_type": "name_contract_type",
    "status_kinds": "name_contract_status",
    "loan_for_kinds": "name_portfolio",
    "insured_kinds": INSURED,
    "int_group": "name_yield_group",
    "combination_count": "product_combination",
    "channel_kinds": "channel_type",
}


def _amount_aggregates() -> dict[str, Column]:
    credit = total("amt_credit")
    annuity = total("amt_annuity")
    return {
        "diff_credit_applied": credit - total("amt_application"),
        "diff_credit_annuity": credit - annuity,
        "debt_income_ratio": ratio(
            credit + annuity - total("amt_goods_price"), credit + annuity
        ),
    }


def amount_features(previous: DataFrame) -> DataFrame:
    """Compute offered minus requested credit, credit minus annuities, and the margin ratio per applicant.

    Despite its name, ``debt_income_ratio`` does not use income: it is the fraction of credit plus
    annuities in excess of the goods price.
    """
    return roll_up(previous, [APPLICANT_ID], _amount_aggregates())


def distinct_count_features(previous: DataFrame) -> DataFrame:
    """Compute ``DISTINCT_COUNT_FEATURES`` per applicant directly from the rows, so no vocabulary is needed."""
    agg_exprs = {
        feature: count_distinct(name)
        for feature, name in DISTINCT_COUNT_FEATURES.items()
    }
    return roll_up(fill_constant(previous, [INSURED]), [APPLICANT_ID], agg_exprs)


def previous_features(
    previous: DataFrame, categories: Categories | None = None
) -> DataFrame:
    """Compute distinct counts, row count, numeric means, amount features and category shares per applicant."""
    previous = fill_constant(previous, [INSURED])
    agg_exprs = {
        "row_count": row_count(),
        **numeric_means(previous, [APPLICANT_ID, PREV_LOAN_ID]),
        **_amount_aggregates(),
    }
    used_names = [*agg_exprs, *DISTINCT_COUNT_FEATURES]
    shares = share_features(
        previous, APPLICANT_ID, previous_prefixes(previous), categories, used_names
    )
    return distinct_count_features(previous).join(
        shares.roll_up(agg_exprs), APPLICANT_ID
    )
