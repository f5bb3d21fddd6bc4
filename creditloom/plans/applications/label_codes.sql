SELECT column_name,
       category,
       row_number() OVER (PARTITION BY column_name ORDER BY min(sk_id_curr)) - 1 AS code,
       min(sk_id_curr) AS first_id
FROM application_train
UNPIVOT (category FOR column_name IN (
    name_contract_type, code_gender, name_income_type, name_housing_type, organization_type))
GROUP BY column_name, category
