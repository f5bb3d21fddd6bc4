WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
), grouped AS (
    SELECT split, sk_id_curr,
           CASE WHEN name_income_type IN (SELECT name_income_type FROM application_train) THEN name_income_type END
               AS kind,
           if(isnan(ext_source_1), NULL, ext_source_1) AS e1,
           if(isnan(ext_source_2), NULL, ext_source_2) AS e2,
           if(isnan(ext_source_3), NULL, ext_source_3) AS e3
    FROM applications
), with_medians AS (
    SELECT split, sk_id_curr,
           coalesce(e1, median(e1) OVER peers) AS s1,
           coalesce(e2, median(e2) OVER peers) AS s2,
           coalesce(e3, median(e3) OVER peers) AS s3
    FROM grouped
    WINDOW peers AS (PARTITION BY split, kind)
), filled AS (
    SELECT * REPLACE (coalesce(s3, avg(s3) OVER (PARTITION BY split)) AS s3) FROM with_medians
)
SELECT split, sk_id_curr,
       s1 AS ext_source_1, s2 AS ext_source_2, s3 AS ext_source_3,
       s1 * s2 AS ext_12, s2 * s3 AS ext_23, s3 * s1 AS ext_31,
       list_avg([s1, s2, s3]) AS avg_ext
FROM filled
