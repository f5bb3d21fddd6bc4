SELECT sk_id_curr, name_contract_type, code_gender, name_income_type, name_housing_type, organization_type
FROM application_train
