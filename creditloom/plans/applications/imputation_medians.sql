WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
), cells AS (
    SELECT split, column_name, if(isnan(value), NULL, value) AS value,
           CASE WHEN column_name = 'amt_annuity' AND code_gender IN (SELECT code_gender FROM application_train)
                THEN code_gender
                WHEN column_name <> 'amt_annuity'
                    AND name_income_type IN (SELECT name_income_type FROM application_train)
                THEN name_income_type END AS group_value
    FROM applications
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (ext_source_1, ext_source_2, ext_source_3, amt_annuity))
)
SELECT split, column_name, group_value,
       count(value) AS known_count,
       count(*) - count(value) AS missing_count,
       median(value) AS median_value
FROM cells
GROUP BY split, column_name, group_value
