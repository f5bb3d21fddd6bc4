SELECT sk_id_bureau,
       nullif(amt_credit_sum_debt / amt_credit_sum, 'NaN') AS debt_ratio,
       nullif(amt_credit_sum_debt / nullif(amt_credit_sum, 0), 'NaN') AS finite_debt_ratio
FROM (SELECT sk_id_bureau, if(isnan(COLUMNS('^amt_')), NULL, COLUMNS('^amt_')) FROM bureau)
