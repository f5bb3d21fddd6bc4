"""Tests for auditing, scoring, appending and retraining on a later delivery with schema and category drift."""

from __future__ import annotations

import csv
import math
import shutil
from collections import Counter
from pathlib import Path
from statistics import fmean

import pytest
from creditloom.features.build import FeatureEncoding
from creditloom.model.settings import BoostingSettings
from creditloom.operators.columns import project
from creditloom.plans.intake.audits import delivery_changes
from creditloom.sources.schemas import HISTORY_TABLES, SOURCE_TABLES
from tests.brute_force import group_rows, known, load
from tests.comparison import assert_rows_equal

# The initial models are single decision stumps so that any reasonable candidate outperforms them.
STUMP_SETTINGS = BoostingSettings(max_rounds=1, max_leaves=2, min_leaf_hessian=10)
CANDIDATE_SETTINGS = BoostingSettings(
    max_rounds=4, learning_rate=0.3, min_leaf_hessian=10
)


@pytest.fixture(scope="module")
def deliveries(data_dir):
    """Load the rows of each source table for both deliveries."""
    flat_tables = (
        "bureau",
        "bureau_balance",
        "previous_application",
        "installments_payments",
    )
    later = {name: load(data_dir, f"later_{name}") for name in flat_tables}
    later |= group_rows(
        load(data_dir, "later_application"),
        lambda row: SOURCE_TABLES[row["target"] is None],
    )
    for row in later["application_test"]:
        del row["target"]
    for row in load(data_dir, "later_balances"):
        for name in filter(row.get, ("pos_cash_balance", "credit_card_balance")):
            snapshot = {
                key: None if isinstance(x, float) and math.isnan(x) else x
                for key, x in row[name].items()
            }
            later.setdefault(name, []).append(
                {key: row[key] for key in ("sk_id_prev", "sk_id_curr")} | snapshot
            )
    return {
        "first": {name: load(data_dir, name) for name in SOURCE_TABLES},
        "later": later,
    }


def count_row_contents(rows):
    counts = Counter({(name, None): len(known(rows, name)) for name in rows[0]})
    counts.update(
        cell for row in rows for cell in row.items() if isinstance(cell[1], str)
    )
    return counts


def mean(values):
    values = [value for value in values if value is not None]
    return fmean(values) if values else None


def test_delivery_changes_lists_all_columns_and_categories_from_both_deliveries(
    spark, data_dir, deliveries
):
    expected = []
    for table in SOURCE_TABLES:
        first, later = (
            count_row_contents(tables[table]) for tables in deliveries.values()
        )
        for key in {*first, *later}:
            shares = first[key] / len(deliveries["first"][table]), later[key] / len(
                deliveries["later"][table]
            )
            change_type = (
                "new" if key not in first else "gone" if key not in later else "kept"
            )
            expected.append((table, *key, change_type, first[key], later[key], *shares))
    assert_rows_equal(delivery_changes(spark, data_dir), expected)
    assert {row[3] for row in expected} == {"new", "gone", "kept"}


def expected_appended_features(deliveries):
    """Yield the expected appended feature rows, computed from each applicant's application and history."""
    first, later = deliveries.values()
    train_rows = sorted(later["application_train"], key=lambda row: row["sk_id_curr"])
    for delivery, tables in deliveries.items():
        applications = [
            (split, row)
            for split in ("train", "test")
            for row in tables[f"application_{split}"]
        ]
        for name in train_rows[0].keys() - first["application_train"][0].keys():
            vocabulary = [
                term
                for term in dict.fromkeys(row[name] for row in train_rows)
                if isinstance(term, str)
            ]
            for split, application in applications:
                value = application.get(name)
                if vocabulary and name in application:
                    value = vocabulary.index(value) if value in vocabulary else -1
                yield delivery, split, application[
                    "sk_id_curr"
                ], "application", name, None, value

        applicant_by_loan = {
            row["sk_id_bureau"]: row["sk_id_curr"] for row in tables["bureau"]
        }
        for table in HISTORY_TABLES:
            if table == "bureau_balance":
                loan_groups = group_rows(
                    tables[table], lambda row: row["sk_id_bureau"]
                ).values()
                histories = group_rows(
                    loan_groups,
                    lambda rows: applicant_by_loan.get(rows[0]["sk_id_bureau"]),
                )
            else:
                histories = {
                    key: [rows]
                    for key, rows in group_rows(
                        tables[table], lambda row: row["sk_id_curr"]
                    ).items()
                }
            for name, category in (
                count_row_contents(later[table]).keys()
                - count_row_contents(first[table]).keys()
            ):
                has_share_features = (
                    name in first[table][0] or table == "previous_application"
                )
                if isinstance(known(later[table], name)[0], str) and (
                    category is None or not has_share_features
                ):
                    continue
                for split, application in applications:
                    groups = (
                        histories.get(application["sk_id_curr"], [])
                        if name in tables[table][0]
                        else []
                    )
                    values = (
                        [
                            row[name] if category is None else row[name] == category
                            for row in rows
                        ]
                        for rows in groups
                    )
                    yield delivery, split, application[
                        "sk_id_curr"
                    ], table, name, category, mean(map(mean, values))
