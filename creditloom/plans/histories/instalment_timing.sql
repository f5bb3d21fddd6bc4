SELECT sk_id_curr,
       coalesce(sum(abs(if(isnan(days_entry_payment), NULL, days_entry_payment))), 0)
           - coalesce(sum(abs(if(isnan(days_instalment), NULL, days_instalment))), 0)
               AS inst_diff_instalment_payment_date
FROM installments_payments
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
