SELECT sk_id_curr, avg(sk_dpd) AS cc_bal_avg_dpd
FROM credit_card_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
