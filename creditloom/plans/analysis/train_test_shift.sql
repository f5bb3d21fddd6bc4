WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
), names AS (
    SELECT column_name FROM (DESCRIBE application_test) WHERE column_type <> 'VARCHAR' AND column_name <> 'sk_id_curr'
), cells AS (
    SELECT split, column_name, if(isnan(value), NULL, value) AS value
    FROM (SELECT split, COLUMNS('^(cnt|amt|days|own|ext|obs|def|flag)_')::DOUBLE FROM applications)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (split))))
), shares AS (
    SELECT *,
           count(value) FILTER (split = 'train') OVER up_to
               / count(value) FILTER (split = 'train') OVER whole AS train_share,
           count(value) FILTER (split = 'test') OVER up_to
               / count(value) FILTER (split = 'test') OVER whole AS test_share
    FROM cells
    WINDOW whole AS (PARTITION BY column_name), up_to AS (PARTITION BY column_name ORDER BY value)
)
SELECT column_name,
       avg((value IS NULL)::INT) FILTER (split = 'train') AS train_missing_share,
       avg((value IS NULL)::INT) FILTER (split = 'test') AS test_missing_share,
       avg(value) FILTER (split = 'train') AS train_mean,
       avg(value) FILTER (split = 'test') AS test_mean,
       max(nullif(abs(train_share - test_share), 'NaN')) AS ks_distance
FROM names LEFT JOIN shares USING (column_name)
GROUP BY column_name
