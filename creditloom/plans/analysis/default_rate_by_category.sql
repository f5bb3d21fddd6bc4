SELECT column_name, category,
       count(*) AS applicants,
       sum(target)::BIGINT AS defaults,
       avg(target) AS default_rate,
       avg(target) / (SELECT nullif(avg(target), 0) FROM application_train) AS lift
FROM application_train
UNPIVOT INCLUDE NULLS (category FOR column_name IN (
    name_contract_type, code_gender, name_income_type, name_housing_type, organization_type))
GROUP BY column_name, category
