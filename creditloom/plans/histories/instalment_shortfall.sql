SELECT sk_id_curr,
       sum(if(NOT isnan(amt_instalment), amt_instalment, 0))
           - sum(if(NOT isnan(amt_payment), amt_payment, 0)) AS inst_diff_instalment_payment
FROM installments_payments
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
