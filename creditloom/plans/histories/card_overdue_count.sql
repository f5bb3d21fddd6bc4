SELECT sk_id_curr, count(*) FILTER (sk_dpd IS DISTINCT FROM 0) / count(DISTINCT sk_id_prev) AS cc_bal_dpd_count
FROM credit_card_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
