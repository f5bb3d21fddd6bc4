"""Row-level features derived from the application table.

Each function defines one feature group. Day columns keep their sign and sentinel values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from creditloom.functions.scalars import (
    in_range,
    ratio,
    row_mean,
    row_sum,
    to_whole_units,
)
from creditloom.operators.columns import columns_matching, add_interactions
from creditloom.sources.schemas import ENQUIRY_COUNTS, EXTERNAL_SCORES

DAYS_PER_YEAR = 365

# Both bounds are inclusive, so an age on a shared boundary sets two flags.
AGE_BANDS = {
    "age_0_25": (0, 25),
    "age_25_35": (25, 35),
    "age_35_50": (35, 50),
    "age_50_70": (50, 70),
}


def external_score_features() -> dict[str, Column]:
    """Return the pairwise products of the external scores and the mean of the non-null scores."""
    score_1, score_2, score_3 = map(col, EXTERNAL_SCORES)
    return {
        "ext_12": score_1 * score_2,
        "ext_23": score_2 * score_3,
        "ext_31": score_3 * score_1,
        "avg_ext": row_mean(EXTERNAL_SCORES),
    }


def time_interaction_features() -> dict[str, Column]:
    """Return interactions of loan amounts with age and employment duration."""
    credit = col("amt_credit")
    days_birth = col("days_birth")
    return {
        "birth_credit": credit * days_birth,
        "birth_annuity": col("amt_annuity") * days_birth,
        "credit_employ_pdt": credit * col("days_employed"),
    }


def purchase_features() -> dict[str, Column]:
    """Return features based on income net of the goods price, with and without the annuity added."""
    income = col("amt_income_total")
    price = col("amt_goods_price")
    income_plus_annuity = col("amt_annuity") + income
    return {
        "cost_income": income - price,
        "ratio_of_debt_credit": ratio(income_plus_annuity - price, "amt_credit"),
        "income_debt_ratio": ratio(income_plus_annuity - price, income_plus_annuity),
    }


def credit_ratios() -> dict[str, Column]:
    """Return ratios between income, credit and annuity, and the ratio of loan term to employment duration."""
    income = col("amt_income_total")
    credit = col("amt_credit")
    annuity = col("amt_annuity")
    loan_term = ratio(credit, annuity)
    return {
        "income_credit_perc": ratio(income, credit),
        "annuity_income_perc": ratio(annuity, income),
        "ann_credit_ratio": ratio(annuity, credit),
        "annuity_length": loan_term,
        "annuity_employed_ratio": ratio(loan_term, "days_employed"),
    }


def employment_features() -> dict[str, Column]:
    """Return features comparing current employment duration with the credit amount and the applicant's age."""
    days_employed = col("days_employed")
    days_birth = col("days_birth")
    employed_ratio = ratio(days_employed, days_birth)
    return {
        "ratio_of_credit_employment": ratio("amt_credit", days_employed),
        "days_employed_perc": employed_ratio,
        "days_unemployed_perc": 1 - employed_ratio,
        "days_unemployed": days_birth - days_employed,
    }


def age_in_years() -> Column:
    """Return the applicant's age in completed years."""
    return to_whole_units("days_birth", DAYS_PER_YEAR, absolute=True)


def age_features() -> dict[str, Column]:
    """Return age, age band flags and the ratio of car age to applicant age."""
    age = age_in_years()
    band_flags = {
        name: in_range(age, low, high) for name, (low, high) in AGE_BANDS.items()
    }
    return {"age": age, **band_flags, "car_age_ratio": ratio("own_car_age", age)}


def household_features() -> dict[str, Column]:
    """Return income and number of children per household member."""
    child_ratio = ratio("cnt_children", "cnt_fam_members")
    return {
        "income_per_person": ratio("amt_income_total", "cnt_fam_members"),
        "child_ratio": child_ratio,
        "children_ratio": child_ratio,
    }


def enquiry_features() -> dict[str, Column]:
    """Return the total number of credit bureau enquiries, or null if any period's count is null."""
    return {"total_no_enquiry": row_sum(ENQUIRY_COUNTS, skip_nulls=False)}


def social_circle_features() -> dict[str, Column]:
    """Return the observed and defaulted social circle counts, each summed over 30 and 60 days past due."""
    return {
        f"tot_soc_{kind}_dpd": row_sum(
            [f"{kind}_{days}_cnt_social_circle" for days in (30, 60)], skip_nulls=False
        )
        for kind in ("obs", "def")
    }


def document_features(applications: DataFrame) -> dict[str, Column]:
    """Return the number of submitted documents, summed over all document flag columns present."""
    flag_cols = columns_matching(applications, "flag_document")
    return {"total_docs_submitted": row_sum(flag_cols, skip_nulls=True).cast("bigint")}


def card_income_features() -> dict[str, Column]:
    """Return mean card balance and mean ATM drawings as ratios to income. Card features must be joined first."""
    return {
        "cc_bal_income_ratio": ratio("cc_bal_amt_balance", "amt_income_total"),
        "cc_payment_income_ratio": ratio(
            "cc_bal_amt_drawings_atm_current", "amt_income_total"
        ),
    }


def add_application_features(imputed_df: DataFrame) -> DataFrame:
    """Add all features that depend only on application columns. Expects imputed input."""
    return add_interactions(
        imputed_df,
        {
            **external_score_features(),
            **time_interaction_features(),
            **purchase_features(),
            **credit_ratios(),
            **employment_features(),
            **age_features(),
            **household_features(),
            **enquiry_features(),
            **social_circle_features(),
            **document_features(imputed_df),
        },
    )
