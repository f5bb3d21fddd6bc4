WITH loans AS (SELECT sk_id_curr, max(sk_dpd) AS worst_dpd FROM pos_cash_balance GROUP BY sk_id_curr, sk_id_prev)
SELECT sk_id_curr, avg(worst_dpd) AS mean_worst_dpd
FROM loans
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
