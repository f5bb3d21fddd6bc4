SELECT sk_id_curr, avg(sk_dpd) AS avg_dpd, avg(sk_dpd_def) AS avg_dpd_def
FROM pos_cash_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
