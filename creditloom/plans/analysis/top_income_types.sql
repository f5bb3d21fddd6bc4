SELECT code_gender,
       (row_number() OVER (PARTITION BY code_gender ORDER BY avg(amt_income_total) DESC, name_income_type))::INT
           AS position,
       name_income_type,
       count(*) AS applicants,
       avg(amt_income_total) AS mean_income
FROM application_train
WHERE code_gender IS NOT NULL AND name_income_type IS NOT NULL AND NOT isnan(amt_income_total)
GROUP BY code_gender, name_income_type
QUALIFY position <= 2
