"""Hand-computed feature tests for a single applicant, and physical plan checks for the aggregations."""

from __future__ import annotations

import re
from datetime import datetime, timezone
from pathlib import Path

import pytest
from pyspark.sql.functions import lit

from creditloom.features import updates
from creditloom.features.application import age_features
from creditloom.features.bureau import balance_features, bureau_features
from creditloom.features.instalments import instalment_features
from creditloom.features.preparation import (
    SCORE_GROUPS,
    MedianImputer,
    compute_group_medians,
)
from creditloom.features.previous import previous_features
from creditloom.features.snapshots import card_features, pos_cash_features
from creditloom.functions.names import alias_columns
from creditloom.plans.catalog import reports
from creditloom.sources.schemas import COLUMN_TYPES, EXTERNAL_SCORES
from creditloom.sources.tables import SourceTables
from creditloom.storage.keyed import KeyedTable
from creditloom.storage.workspace import materialize, create_local_df
from tests.comparison import assert_rows_equal, physical_plan


def table(spark, name, **columns):
    """Build a source table from the given columns. sk_id_curr defaults to 1 and all other columns to null."""
    column_types = COLUMN_TYPES[name]
    rows = [
        {"sk_id_curr": 1, **dict(zip(columns, values))}
        for values in zip(*columns.values(), strict=True)
    ]
    schema = ", ".join(f"{column} {dtype}" for column, dtype in column_types.items())
    return create_local_df(
        spark, [[row.get(column) for column in column_types] for row in rows], schema
    )


def assert_features(features_df, **expected):
    (row,) = features_df.collect()
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_bureau_features_weight_loans_equally_regardless_of_history_length(spark):
    bureau_df = table(
        spark,
        "bureau",
        sk_id_bureau=[10, 11, 12],
        credit_active=["Open", "open", None],
        days_credit=[-100, -400, -250],
        days_credit_enddate=[-5, 0, None],
        amt_credit_sum_debt=[50, None, 25],
        amt_credit_sum=[100, 200, None],
        cnt_credit_prolong=[0, 3, None],
    )
    balance_df = table(
        spark,
        "bureau_balance",
        sk_id_bureau=[10, 10, 10, 11],
        months_balance=[0, -1, -2, 0],
        status="CC0C",
    )
    assert_features(
        bureau_features(bureau_df, balance_features(balance_df)),
        loan_count=3,
        days_diff=100,
        credit_enddate_percentage=2 / 3,
        debt_credit_ratio=0.25,
        avg_creditdays_prolonged=1,
        amt_credit_sum=100,
        avg_buro_buro_bal_status_C=5 / 6,
        avg_buro_buro_count=2,
        **{"ca__Open": 1 / 3, "ca__open~2": 1 / 3},
    )


def test_previous_features_compute_differences_and_ratios_from_totals(spark):
    previous_df = table(
        spark,
        "previous_application",
        amt_credit=[100, 200],
        amt_application=[90, 250],
        amt_annuity=[10, None],
        amt_goods_price=[80, None],
        nflag_insured_on_approval=[1, None],
        channel_type=["Web", "web"],
    )
    assert_features(
        previous_features(previous_df),
        diff_credit_applied=-40,
        diff_credit_annuity=290,
        debt_income_ratio=230 / 310,
        insured_kinds=2,
        channel_kinds=2,
        loan_type=0,
    )


def test_insurance_flag_distinct_count_is_exact_for_non_binary_values(spark):
    previous_df = table(
        spark, "previous_application", nflag_insured_on_approval=[0, None, 0.5, 7]
    )
    assert_features(previous_features(previous_df), insured_kinds=3)


def test_unseen_category_is_included_in_distinct_counts_and_denominators(spark):
    previous_df = table(spark, "previous_application", channel_type=["Web", "Phone"])
    assert_features(
        previous_features(previous_df, {"channel_type": ["Web"]}),
        channel_kinds=2,
        channel_type_Web=0.5,
    )


def test_null_days_past_due_counts_as_overdue(spark):
    balance_df = table(
        spark, "pos_cash_balance", sk_id_prev=[1, 1, 1, 2], sk_dpd=[0, 5, None, 0]
    )
    assert_features(
        pos_cash_features(balance_df),
        dpd_count=1,
        avg_dpd=5 / 3,
        row_count=4,
        ratio_pay_topay=None,
    )


def test_card_features_truncate_instalments_and_do_not_count_null_payments_as_missed(
    spark,
):
    balance_df = table(
        spark,
        "credit_card_balance",
        sk_id_prev=[1, 1, 2, 2],
        cnt_instalment_mature_cum=[1, 4, 3, 3],
        amt_inst_min_regularity=[10, 10, None, 10],
        amt_payment_current=[5, 10, 0, None],
    )
    assert_features(
        card_features(balance_df),
        cc_bal_installments_per_loan=3,
        cc_bal_percentage_missed_payments=25,
    )


def test_unpaid_instalment_contributes_only_to_amount_due(spark):
    payments_df = table(
        spark,
        "installments_payments",
        days_instalment=[-30, -10],
        days_entry_payment=[-35, None],
        amt_instalment=[100, 100],
        amt_payment=[100, None],
    )
    features_df = instalment_features(payments_df)
    assert_features(
        features_df,
        inst_diff_instalment_payment=100,
        inst_diff_instalment_payment_date=-5,
    )


def test_only_third_external_score_falls_back_to_mean_after_median_imputation(spark):
    scores = dict.fromkeys(EXTERNAL_SCORES, [0.1, 0.2, 0.9, None, None])
    df = table(
        spark,
        "application_test",
        sk_id_curr=range(5),
        name_income_type="ggggh",
        **scores,
    )
    df = df.withColumn("split", lit("test"))
    imputed_df = MedianImputer(
        materialize(compute_group_medians(df, 5, SCORE_GROUPS)), SCORE_GROUPS
    ).fill(df)
    assert_rows_equal(
        imputed_df.where("sk_id_curr > 2").select(*EXTERNAL_SCORES),
        [(0.2, 0.2, 0.2), (None, None, 0.35)],
    )


def test_boundary_age_falls_in_both_bands(spark):
    ages_df = table(
        spark, "application_test", days_birth=[-9489, -9490, -25915]
    ).select(*alias_columns(age_features()))
    assert_rows_equal(
        ages_df.drop("car_age_ratio"),
        [(25, 1, 1, 0, 0), (26, 0, 1, 0, 0), (71, 0, 0, 0, 0)],
    )


def test_merge_reports_is_order_independent_and_idempotent(
    spark, awkward_dir, tmp_path
):
    tables = SourceTables(spark, awkward_dir)
    loan_table = KeyedTable(spark, str(tmp_path), ["sk_id_bureau"])
    updates.init_loan_table(loan_table, tables["bureau"])
    for batch_filter in ("update_id % 2 = 1", "update_id % 2 = 0", "true"):
        updates.merge_reports(loan_table, tables["bureau_updates"].where(batch_filter))
    assert not list(Path(loan_table.current().path).rglob("*.parquet"))
    assert_rows_equal(
        loan_table.read().drop("reported_at"),
        reports()["bureau_upsert"](spark, awkward_dir),
    )


def test_refresh_writes_only_affected_applicants_and_deletes_those_without_loans(
    spark, tmp_path
):
    bureau_df = table(spark, "bureau", sk_id_bureau=[10, 20, 30], sk_id_curr=[1, 2, 3])
    now = datetime.now(timezone.utc)
    updates_df = table(
        spark,
        "bureau_updates",
        update_id=[1],
        reported_at=[now],
        sk_id_bureau=[10],
        sk_id_curr=[2],
    )
    portfolios = KeyedTable(spark, str(tmp_path), ["sk_id_curr"])
    updates.init_portfolio_table(portfolios, bureau_df)
    for _ in range(2):
        updates.refresh_portfolios(portfolios, bureau_df, updates_df)
        assert_rows_equal(
            portfolios.read().select("sk_id_curr", "loan_count", "refreshed"),
            [(2, 2, True), (3, 1, False)],
        )
        assert spark.read.parquet(portfolios.current().path).count() == 2


@pytest.mark.parametrize(
    ("name", "shuffles"),
    [
        ("app_age_household", 0),
        ("instalment_features", 1),
        ("instalment_feature_backfill", 1),
        ("bureau_credit_gap", 1),
        ("prev_diversity", 2),
        ("previous_category_shares", 1),
        ("pos_feature_values", 2),
        ("card_instalments_per_loan", 2),
    ],
)
def test_aggregation_plans_have_minimal_shuffles_and_no_joins_or_sorts(
    spark, awkward_dir, name, shuffles
):
    plan = physical_plan(reports()[name](spark, awkward_dir))
    assert len(re.findall(r"\) Exchange", plan)) == shuffles
    assert not re.search("Join|Window|Sort", plan)


def test_status_roll_rates_avoid_sort_aggregate(spark, awkward_dir):
    assert "SortAggregate" not in physical_plan(
        reports()["status_roll_rates"](spark, awkward_dir)
    )


def test_single_feature_prunes_columns_and_pushes_down_filters(spark, awkward_dir):
    plan = physical_plan(reports()["bureau_debt_ratio"](spark, awkward_dir))
    assert (
        "ReadSchema: struct<sk_id_curr:bigint,amt_credit_sum:double,amt_credit_sum_debt:double>"
        in plan
    )
    assert "PushedFilters: [IsNotNull(sk_id_curr)]" in plan
