SELECT sk_id_curr,
       count(*) FILTER (sk_dpd IS DISTINCT FROM 0) AS sk_dpd,
       count(*) FILTER (sk_dpd_def IS DISTINCT FROM 0) AS sk_dpd_def
FROM pos_cash_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
