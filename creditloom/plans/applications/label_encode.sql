WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
), codes AS (
    SELECT column_name, category, row_number() OVER (PARTITION BY column_name ORDER BY min(sk_id_curr)) - 1 AS code
    FROM application_train
    UNPIVOT (category FOR column_name IN (
        name_contract_type, code_gender, name_income_type, name_housing_type, organization_type))
    GROUP BY column_name, category
), cells AS (
    SELECT split, sk_id_curr, column_name, category
    FROM applications
    UNPIVOT INCLUDE NULLS (category FOR column_name IN (
        name_contract_type, code_gender, name_income_type, name_housing_type, organization_type))
)
SELECT split,
       sk_id_curr,
       coalesce(max(code) FILTER (column_name = 'name_contract_type'), -1) AS name_contract_type,
       coalesce(max(code) FILTER (column_name = 'code_gender'), -1) AS code_gender,
       coalesce(max(code) FILTER (column_name = 'name_income_type'), -1) AS name_income_type,
       coalesce(max(code) FILTER (column_name = 'name_housing_type'), -1) AS name_housing_type,
       coalesce(max(code) FILTER (column_name = 'organization_type'), -1) AS organization_type
FROM cells
LEFT JOIN codes USING (column_name, category)
GROUP BY split, sk_id_curr
