SELECT sk_id_curr,
       100 * count(*) FILTER (if(isnan(days_entry_payment), NULL, days_entry_payment) > days_instalment)
           / count(*) AS percentage_late
FROM installments_payments
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
