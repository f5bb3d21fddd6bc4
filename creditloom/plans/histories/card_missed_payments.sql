SELECT sk_id_curr,
       100 * count(*) FILTER (amt_payment_current < amt_inst_min_regularity AND NOT isnan(amt_inst_min_regularity))
           / count(*) AS cc_bal_percentage_missed_payments
FROM credit_card_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
