SELECT sk_id_curr,
       nullif(sum(if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0))
              / sum(if(NOT isnan(amt_credit_sum), amt_credit_sum, 0)), 'NaN') AS debt_credit_ratio
FROM bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
