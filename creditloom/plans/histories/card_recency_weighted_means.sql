SELECT sk_id_curr,
       count(*) AS row_count,
       weighted_avg(amt_balance, -1 / months_balance) AS amt_balance,
       weighted_avg(amt_drawings_atm_current, -1 / months_balance) AS amt_drawings_atm_current,
       weighted_avg(amt_drawings_current, -1 / months_balance) AS amt_drawings_current,
       weighted_avg(amt_inst_min_regularity, -1 / months_balance) AS amt_inst_min_regularity,
       weighted_avg(amt_payment_current, -1 / months_balance) AS amt_payment_current,
       weighted_avg(sk_dpd, -1 / months_balance) AS sk_dpd
FROM (SELECT if(isnan(COLUMNS('^(sk|months|amt)_')), NULL, COLUMNS('^(sk|months|amt)_')) FROM credit_card_balance)
WHERE sk_id_curr IS NOT NULL AND months_balance < 0
GROUP BY sk_id_curr
