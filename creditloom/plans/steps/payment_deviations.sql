SELECT sk_id_prev, num_instalment_number,
       amt_instalment - amt_payment AS amt_short,
       days_entry_payment - days_instalment AS days_late,
       amt_instalment * (days_entry_payment - days_instalment) AS amt_days_late
FROM (SELECT if(isnan(COLUMNS(*)), NULL, COLUMNS(*)) FROM installments_payments)
