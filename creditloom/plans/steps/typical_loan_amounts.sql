SELECT credit_type,
       median(if(isnan(amt_credit_sum), NULL, amt_credit_sum)) AS amt_credit_sum,
       median(if(isnan(amt_credit_sum_debt), NULL, amt_credit_sum_debt)) AS amt_credit_sum_debt
FROM bureau
GROUP BY credit_type
