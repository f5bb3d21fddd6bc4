SELECT sk_id_curr, credit_currency,
       sum(if(NOT isnan(amt_credit_sum), amt_credit_sum, 0)) AS amt_credit_sum,
       sum(if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0)) AS amt_credit_sum_debt
FROM bureau
WHERE sk_id_curr IS NOT NULL AND credit_currency IS NOT NULL
GROUP BY sk_id_curr, credit_currency
