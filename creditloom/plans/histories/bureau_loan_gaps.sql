SELECT sk_id_bureau, sk_id_curr, days_credit,
       row_number() OVER newest_first AS position,
       coalesce(lag(days_credit) OVER newest_first - days_credit, 0) AS days_diff
FROM bureau
WHERE sk_id_curr IS NOT NULL
WINDOW newest_first AS (PARTITION BY sk_id_curr ORDER BY days_credit DESC NULLS LAST, sk_id_bureau)
