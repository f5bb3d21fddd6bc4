SELECT sk_id_prev, sk_id_curr,
       num_instalment_number AS inst_number,
       if(isnan(days_instalment), NULL, days_instalment) AS inst_days_instalment,
       if(isnan(days_entry_payment), NULL, days_entry_payment) AS inst_days_entry_payment,
       if(isnan(amt_instalment), NULL, amt_instalment) AS inst_amt_instalment,
       if(isnan(amt_payment), NULL, amt_payment) AS inst_amt_payment
FROM installments_payments
