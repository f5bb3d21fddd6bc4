SELECT sk_id_prev,
       avg(num_instalment_number) AS mean_num_instalment_number,
       avg(days_instalment) FILTER (NOT isnan(days_instalment)) AS mean_days_instalment,
       avg(days_entry_payment) FILTER (NOT isnan(days_entry_payment)) AS mean_days_entry_payment,
       avg(amt_instalment) FILTER (NOT isnan(amt_instalment)) AS mean_amt_instalment,
       avg(amt_payment) FILTER (NOT isnan(amt_payment)) AS mean_amt_payment
FROM installments_payments
GROUP BY sk_id_prev
