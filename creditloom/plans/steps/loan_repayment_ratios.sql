SELECT sk_id_prev,
       nullif(sum(if(NOT isnan(amt_payment), amt_payment, 0))
              / sum(if(NOT isnan(amt_instalment), amt_instalment, 0)), 'NaN') AS repayment_ratio
FROM installments_payments
GROUP BY sk_id_prev
