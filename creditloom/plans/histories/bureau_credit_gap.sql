WITH loans AS (
    SELECT sk_id_curr,
           lag(days_credit) OVER (PARTITION BY sk_id_curr ORDER BY days_credit DESC NULLS LAST) - days_credit AS gap
    FROM bureau
)
SELECT sk_id_curr, avg(coalesce(gap, 0)) AS days_diff
FROM loans
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
