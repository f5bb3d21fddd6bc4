WITH loans AS (
    SELECT sk_id_curr, count(*) FILTER (sk_dpd IS DISTINCT FROM 0) AS overdue
    FROM pos_cash_balance
    GROUP BY sk_id_curr, sk_id_prev
)
SELECT sk_id_curr, avg(overdue) AS dpd_count
FROM loans
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
