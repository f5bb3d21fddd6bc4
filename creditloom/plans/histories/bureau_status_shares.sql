WITH months AS (
    SELECT sk_id_curr, status,
           count(*) OVER (PARTITION BY sk_id_bureau) AS loan_rows,
           count(DISTINCT sk_id_bureau) OVER (PARTITION BY sk_id_curr) AS loans
    FROM bureau_balance JOIN bureau USING (sk_id_bureau)
)
SELECT sk_id_curr, 'avg_buro_buro_bal_status_' || status AS feature, sum(1 / loan_rows) / loans AS share
FROM months
WHERE sk_id_curr IS NOT NULL AND status IS NOT NULL
GROUP BY sk_id_curr, status, loans
