"""Test reports on a small dataset against hand-calculated expected values.

Applicants 1 to 4 are labelled, of whom 1 and 3 defaulted, and applicant 5 is new. Applicant 9 has no application.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from math import inf

import pyarrow as pa
import pytest

from creditloom.plans.catalog import reports
from tests import awkward_tables
from tests.comparison import assert_rows_equal

# Omitted columns default to null.
TABLES = {
    "application_train": {
        "sk_id_curr": [1, 2, 3, 4],
        "target": [1, 0, 1, 0],
        "code_gender": ["F", "F", "F", None],
        "name_income_type": ["b", "a", "c", "a"],
        "organization_type": ["mill", "mill", "mill", "farm"],
        "amt_income_total": [25_000, 25_000, 0, 100],
        "amt_credit": [100_000, 50_000, 0, None],
        "amt_annuity": [1_000, None, 3_000, None],
        "amt_goods_price": [6_000, 27_000, 3_000, None],
        "days_birth": [-10_000, -10_950, -10_949, -20_000],
        "days_employed": [-500, 0, 0, None],
        "ext_source_1": [0.1, 0.2, 0.2, None],
        "ext_source_2": [0.5, None, None, None],
        "amt_req_credit_bureau_day": [2, None, None, None],
    },
    "application_test": {
        "sk_id_curr": [5],
        "days_birth": [-9_000],
        "ext_source_1": [0.2],
        "amt_credit": [7],
    },
    "bureau": {
        "sk_id_bureau": [10, 11, 12, 13, 20, 30],
        "sk_id_curr": [1, 1, 1, 1, 2, None],
        "credit_type": ["car", "car", "car", None, "Car", "car"],
        "credit_currency": ["x", "x", "y", None, "x", "x"],
        "days_credit": [-1, -730, -730, None, -100, -100],
        "days_credit_enddate": [0, -1, -365, None, 729, 730],
        "amt_credit_sum": [100, 100, 0, None, 0, 300],
        "amt_credit_sum_debt": [50, None, -10, None, 40, 0],
    },
    "bureau_balance": {
        "sk_id_bureau": [10, 10, 10, 10, 10, 10, 11, 11, 99],
        "months_balance": [-3, -2, -2, -1, 0, 0, -2, 0, None],
        "status": ["0", "0", "0", "1", "1", "C", "0", "C", None],
    },
    "previous_application": {
        "sk_id_prev": [100, 100, 101, 102],
        "sk_id_curr": [1, 1, 1, 9],
        "days_decision": [-50, -50, -20, None],
        "amt_credit": [30, 30, 60, 5],
    },
    "pos_cash_balance": {
        "sk_id_prev": [100, 100, 101, 101],
        "sk_id_curr": [1] * 4,
        "sk_dpd": [0, 30, 90, None],
    },
    "credit_card_balance": {
        "sk_id_prev": [100, 100, 100, 200, 300],
        "sk_id_curr": [1, 1, 1, 2, 9],
        "months_balance": [-1, -2, 0, -4, 0],
        "amt_balance": [30, 60, 900, None, 1],
        "amt_drawings_atm_current": [10, None, 0, 5, 0],
        "amt_drawings_current": [10, 30, 0, 0, None],
    },
    "installments_payments": {
        "sk_id_prev": [100, 100, 100, 100, 200, 500],
        "sk_id_curr": [1, 1, 1, 1, 2, 5],
        "num_instalment_number": [1, 2, 3, 4, 1, 1],
        "days_instalment": [-360, -180, -90, -30, -10, None],
        "days_entry_payment": [-360, -179, -95, None, -10, None],
        "amt_instalment": [10, 10, 10, 10, 0, None],
        "amt_payment": [10, 8, 10, None, 4, None],
    },
    # Synthetic test data: the last line is deliberately malformed.
    "bureau_csv_lines": {
        "line_id": [1, 2, 3, 4],
        "file_name": ["f"] * 4,
        "line_no": [1, 2, 3, 4],
        "line_text": ["header", '1,"2",3,x', "-4,NA,.5,6", 'x,"open'],
    },
}

# Report name -> (columns to compare, or all if empty; row filter; expected rows).
EXPECTED = {
    "status_roll_rates": ("", "true", [("0", "0", 1, 0.5), ("0", "1", 1, 0.5)]),
    "link_audit": (
        "",
        "table_name IN ('bureau', 'bureau_balance', 'credit_card_balance')",
        [
            ("bureau", "sk_id_curr", 6, 1, 0, 0, 3),
            ("bureau_balance", "sk_id_bureau", 9, 0, 1, 1, 4),
            ("credit_card_balance", "sk_id_curr", 5, 0, 1, 1, 3),
            ("credit_card_balance", "sk_id_prev", 5, 0, 2, 2, 2),
        ],
    ),
    "repeated_rows_audit": (
        "",
        "row_count > distinct_keys",
        [
            ("bureau_balance", 9, 8, 7, 1),
            ("previous_application", 4, 3, 3, 0),
            ("pos_cash_balance", 4, 4, 2, 2),
        ],
    ),
    "train_test_shift": (
        "",
        "column_name IN ('ext_source_1', 'ext_source_2')",
        [
            ("ext_source_1", 0.25, 0.0, 0.5 / 3, 0.2, 1 / 3),
            ("ext_source_2", 0.75, 1.0, 0.5, None, None),
        ],
    ),
    "score_decile_gains": (
        "decile applicants defaults min_score default_rate captured_share",
        "score_name = 'ext_source_1'",
        [(1, 1, 1, 0.1, 1.0, 0.5), (4, 1, 0, 0.2, 0.0, 0.5), (7, 1, 1, 0.2, 1.0, 1.0)],
    ),
    "external_score_precision_recall": (
        "",
        "true",
        [
            ("ext_source_1", 1, 0.1, 1.0, 0.5, 5 / 6),
            ("ext_source_1", 2, 0.2, 2 / 3, 1.0, 5 / 6),
            ("ext_source_2", 1, 0.5, 1.0, 1.0, 1.0),
        ],
    ),
    "bureau_loan_gaps": (
        "sk_id_bureau position days_diff",
        "true",
        [(10, 1, 0), (11, 2, 729), (12, 3, 0), (13, 4, 0), (20, 1, 0)],
    ),
    "top_debtor_loans": (
        "sk_id_bureau debt total_debt position",
        "true",
        [
            (10, 50, 40, 1),
            (11, 0, 40, 1),
            (12, -10, 40, 1),
            (13, 0, 40, 1),
            (20, 40, 40, 2),
        ],
    ),
    "card_recency_weighted_means": (
        "sk_id_curr row_count amt_balance amt_drawings_atm_current",
        "true",
        [(1, 2, 40, 10), (2, 1, None, 5)],
    ),
    "instalment_feature_backfill": (
        "",
        "true",
        [
            (-360, 1, 1, 1, 10, 10, 0),
            (-180, 1, 2, 1, 20, 10, 10),
            (0, 1, 4, 3, 40, 28, 12),
            (0, 2, 1, 1, 0, 4, -4),
        ],
    ),
    "csv_schema_inference": (
        "position records missing_count inferred_type",
        "position <= 5",
        [
            (1, 2, 0, "bigint"),
            (2, 2, 1, "double"),
            (3, 2, 0, "double"),
            (4, 2, 0, "string"),
            (5, 2, 2, "double"),
        ],
    ),
    "app_affordability": (
        "",
        "sk_id_curr <= 4",
        [
            (
                "train",
                1,
                1_000,
                19_000,
                0.2,
                10 / 13,
                0.25,
                0.04,
                0.01,
                100,
                -0.2,
                -1e9,
                -1e7,
            ),
            (
                "train",
                2,
                2_000,
                -2_000,
                0,
                0,
                0.5,
                0.08,
                0.04,
                25,
                inf,
                -547_500_000,
                -21_900_000,
            ),
            (
                "train",
                3,
                3_000,
                -3_000,
                None,
                0,
                None,
                inf,
                inf,
                0,
                None,
                0,
                -32_847_000,
            ),
            ("train", 4, *[None] * 11),
        ],
    ),
    "app_employment": (
        "",
        "sk_id_curr <= 4",
        [
            ("train", 1, -5e7, -200, 0.05, 0.95, -9_500),
            ("train", 2, 0, inf, 0, 1, -10_950),
            ("train", 3, 0, None, 0, 1, -10_949),
            ("train", 4, *[None] * 5),
        ],
    ),
    "card_cash_ratio": ("", "true", [(1, 25), (2, inf), (9, None)]),
    "default_rate_by_category": (
        "category applicants defaults default_rate lift",
        "column_name = 'code_gender'",
        [("F", 3, 2, 2 / 3, 4 / 3), (None, 1, 0, 0, 0)],
    ),
    "default_rate_by_history": (
        "",
        "true",
        [
            (*[True] * 5, 1, 1, 1),
            (True, False, False, True, True, 1, 0, 0),
            (*[False] * 5, 2, 1, 0.5),
        ],
    ),
    "default_rate_by_lateness": (
        "",
        "true",
        [(-1, 2, 1, 0, 0.5), (0, 1, 0, 1, 0), (4, 1, 1, 3, 1)],
    ),
    "credit_histograms": (
        "bin_start row_count share is_peak",
        "column_name <> 'amt_credit_sum'",
        [
            (-100, 3, 0.6, True),
            (-800, 2, 0.4, False),
            (0, 2, 2 / 3, True),
            (100_000, 1, 1 / 3, False),
        ],
    ),
    "income_histogram_by_gender": (
        "",
        "true",
        [("F", 0, 1, 1 / 3), ("F", 25_000, 2, 2 / 3), (None, 0, 1, 1)],
    ),
    "age_histogram_by_outcome": (
        "",
        "true",
        [(1, 25, 2, 1, True), (0, 30, 1, 0.5, True), (0, 50, 1, 0.5, True)],
    ),
    "top_income_types": (
        "",
        "true",
        [("F", 1, "a", 1, 25_000), ("F", 2, "b", 1, 25_000)],
    ),
    "reported_months": ("", "true", [(10, 6, 6), (11, 2, 2), (99, 0, 0)]),
    "totals_by_currency": (
        "",
        "true",
        [(1, "x", 200, 50), (1, "y", 0, -10), (2, "x", 0, 40)],
    ),
    "loan_mean_delays": ("", "true", [(100, 15, None), (101, 90, None)]),
    "card_peaks": (
        "sk_id_prev amt_balance",
        "true",
        [(100, 900), (200, None), (300, 1)],
    ),
    "loan_variety": ("", "true", [(1, 1, 2), (2, 1, 1)]),
    "typical_loan_amounts": (
        "",
        "true",
        [("car", 100, 0), ("Car", 0, 40), (None, None, None)],
    ),
    "loan_payment_means": (
        "sk_id_prev mean_amt_payment",
        "true",
        [(100, 28 / 3), (200, 4), (500, None)],
    ),
    "loan_status_shares": (
        "",
        "sk_id_bureau > 10",
        [(11, "buro_bal_status_0", 0.5), (11, "buro_bal_status_C", 0.5)],
    ),
    "overdue_months": ("", "true", [(1, 3, 4)]),
    "late_payment_percentages": ("", "true", [(1, 25), (2, 0), (5, 0)]),
    "mean_worst_delays": ("", "true", [(1, 60)]),
    "loan_repayment_ratios": ("", "true", [(100, 0.7), (200, inf), (500, None)]),
    "amounts_against_earlier": (
        "amt_credit_x amt_credit_y",
        "sk_id_curr IN (1, 5, 9)",
        [(100_000, 40), (7, None)],
    ),
    "balances_against_usual": (
        "amt_balance mean_balance peak_balance",
        "sk_id_curr < 9",
        [(30, 330, 900), (60, 330, 900), (900, 330, 900), (None, None, None)],
    ),
    "months_with_loan_length": (
        "sk_id_bureau buro_count",
        "sk_id_bureau > 10",
        [(11, 2), (11, 2), (99, 0)],
    ),
    "history_depth": (
        "",
        "sk_id_curr IN (1, 5)",
        [(1, "train", 4, 3, 4, 3, 4), (5, "test", *[None] * 4, 1)],
    ),
    "new_applicant_payments": ("sk_id_prev", "true", [(500,)]),
    "all_snapshots": (
        "table_name",
        "sk_id_prev = 100",
        [("pos_cash_balance",)] * 2 + [("credit_card_balance",)] * 3,
    ),
    "application_intervals": (
        "sk_id_prev position days_since_last",
        "true",
        [(100, 1, 0), (101, 2, 30), (102, 1, 0)],
    ),
    "loans_ranked_in_kind": (
        "sk_id_bureau position",
        "true",
        [(30, 1), (10, 2), (11, 3), (12, 4), (13, 1), (20, 1)],
    ),
    "largest_applications": ("", "true", [(5, 7, None, 1)]),
    "loan_indicators": (
        "",
        "sk_id_bureau IN (12, 13, 20)",
        [(12, [0, 1, 0, 1]), (13, [0] * 4), (20, [1, 0, 1, 0])],
    ),
    "zero_filled_loans": (
        "",
        "sk_id_bureau IN (11, 13)",
        [(11, 100, 0, 0), (13, 0, 0, 0)],
    ),
    "amounts_filled_by_employer": (
        "",
        "sk_id_curr IN (2, 4)",
        [(2, 2_000, 27_000), (4, None, None)],
    ),
    "mean_filled_scores": ("", "sk_id_curr = 4", [(4, 0.5 / 3, 0.5, None)]),
    "payment_deviations": (
        "",
        "num_instalment_number > 1",
        [(100, 2, 2, 1, 10), (100, 3, 0, -5, -50), (100, 4, None, None, None)],
    ),
    "loan_debt_ratios": (
        "",
        "sk_id_bureau < 13",
        [(10, 0.5, 0.5), (11, None, None), (12, -inf, None)],
    ),
    "loan_years": (
        "",
        "sk_id_bureau > 10",
        [(11, 2, 0), (12, 2, -1), (13, None, None), (20, 0, 1), (30, 0, 2)],
    ),
    "loan_running_flags": (
        "sk_id_bureau is_running",
        "sk_id_bureau < 20",
        [(10, 1), (11, 0), (12, 0), (13, 1)],
    ),
    "arrears_stages": (
        "sk_dpd overdue in_collection in_default",
        "true",
        [(0, 0, 0, 0), (30, 1, 1, 0), (90, 1, 1, 1), (None, 0, 0, 0)],
    ),
    "enquiry_totals": ("", "sk_id_curr < 3", [(1, None, 2), (2, None, 0)]),
    "known_score_means": ("", "true", [(1, 0.3), (2, 0.2), (3, 0.2), (4, None)]),
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Return a future per report with the rows to compare. Run concurrently, as one report leaves most cores idle."""
    schemas = {name: table.schema for name, table in awkward_tables.build().items()}
    tables = {
        name: pa.Table.from_pylist(pa.table(data).to_pylist(), schemas[name])
        for name, data in TABLES.items()
    }
    input_dir = awkward_tables.write(tables, tmp_path_factory.mktemp("worked"))
    reports_by_name = reports()

    def run_report(name):
        columns, condition, _ = EXPECTED[name]
        return (
            reports_by_name[name](spark, input_dir)
            .where(condition)
            .select(columns.split() or "*")
            .collect()
        )

    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(run_report, name) for name in EXPECTED}


@pytest.mark.parametrize("name", EXPECTED)
def test_report_matches_hand_calculated_rows(results, name):
    assert_rows_equal(results[name].result(), EXPECTED[name][2])
