"""Source table names, join keys and the columns that the jobs rely on.

Source data may contain additional columns, which the jobs carry through based on their data type.
"""

from __future__ import annotations

APPLICANT_ID = "sk_id_curr"
BUREAU_LOAN_ID = "sk_id_bureau"
PREV_LOAN_ID = "sk_id_prev"
TARGET = "target"

SPLIT = "split"
TRAIN = "train"
TEST = "test"

EXTERNAL_SCORES = ("ext_source_1", "ext_source_2", "ext_source_3")
ENQUIRY_COUNTS = tuple(
    f"amt_req_credit_bureau_{period}"
    for period in ("hour", "day", "week", "mon", "qrt", "year")
)

_APPLICATION_COLUMN_TYPES = {
    "name_contract_type": "string",
    "code_gender": "string",
    "name_income_type": "string",
    "name_housing_type": "string",
    "organization_type": "string",
    "cnt_children": "bigint",
    "cnt_fam_members": "double",
    "amt_income_total": "double",
    "amt_credit": "double",
    "amt_annuity": "double",
    "amt_goods_price": "double",
    "days_birth": "bigint",
    "days_employed": "bigint",
    "own_car_age": "double",
    **dict.fromkeys(EXTERNAL_SCORES, "double"),
    "obs_30_cnt_social_circle": "double",
    "def_30_cnt_social_circle": "double",
    "obs_60_cnt_social_circle": "double",
    "def_60_cnt_social_circle": "double",
    **{f"flag_document_{number}": "bigint" for number in range(2, 8)},
    **dict.fromkeys(ENQUIRY_COUNTS, "double"),
}

_BUREAU_COLUMN_TYPES = {
    BUREAU_LOAN_ID: "bigint",
    APPLICANT_ID: "bigint",
    "credit_active": "string",
    "credit_currency": "string",
    "credit_type": "string",
    "days_credit": "bigint",
    "days_credit_enddate": "double",
    "amt_credit_sum": "double",
    "amt_credit_sum_debt": "double",
    "cnt_credit_prolong": "double",
}

COLUMN_TYPES = {
    "application_train": {
        APPLICANT_ID: "bigint",
        TARGET: "bigint",
        **_APPLICATION_COLUMN_TYPES,
    },
    "application_test": {APPLICANT_ID: "bigint", **_APPLICATION_COLUMN_TYPES},
    "bureau": _BUREAU_COLUMN_TYPES,
    "bureau_balance": {
        BUREAU_LOAN_ID: "bigint",
        "months_balance": "bigint",
        "status": "string",
    },
    "previous_application": {
        PREV_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "name_contract_type": "string",
        "name_contract_status": "string",
        "name_portfolio": "string",
        "name_yield_group": "string",
        "product_combination": "string",
        "channel_type": "string",
        "amt_application": "double",
        "amt_credit": "double",
        "amt_annuity": "double",
        "amt_goods_price": "double",
        "nflag_insured_on_approval": "double",
        "days_decision": "bigint",
    },
    "pos_cash_balance": {
        PREV_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "months_balance": "bigint",
        "name_contract_status": "string",
        "cnt_instalment": "double",
        "cnt_instalment_future": "double",
        "sk_dpd": "bigint",
        "sk_dpd_def": "bigint",
    },
    "credit_card_balance": {
        PREV_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "months_balance": "bigint",
        "name_contract_status": "string",
        "amt_balance": "double",
        "amt_drawings_atm_current": "double",
        "amt_drawings_current": "double",
        "amt_inst_min_regularity": "double",
        "amt_payment_current": "double",
        "cnt_instalment_mature_cum": "double",
        "sk_dpd": "bigint",
    },
    "installments_payments": {
        PREV_LOAN_ID: "bigint",
        APPLICANT_ID: "bigint",
        "num_instalment_number": "bigint",
        "days_instalment": "double",
        "days_entry_payment": "double",
        "amt_instalment": "double",
        "amt_payment": "double",
    },
    "bureau_updates": {
        "update_id": "bigint",
        "reported_at": "timestamp",
        **_BUREAU_COLUMN_TYPES,
    },
    "bureau_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "bigint",
        "line_text": "string",
    },
}

# History tables keyed directly by applicant ID, in the order they are joined to the feature matrix.
APPLICANT_HISTORY_TABLES = (
    "bureau",
    "previous_application",
    "pos_cash_balance",
    "credit_card_balance",
    "installments_payments",
)
HISTORY_TABLES = ("bureau_balance", *APPLICANT_HISTORY_TABLES)
SOURCE_TABLES = ("application_train", "application_test", *HISTORY_TABLES)
