SELECT sk_id_curr,
       nullif(100 * sum(if(NOT isnan(amt_drawings_atm_current), amt_drawings_atm_current, 0))
              / sum(if(NOT isnan(amt_drawings_current), amt_drawings_current, 0)), 'NaN') AS cc_bal_cash_card_ratio
FROM credit_card_balance
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
