SELECT sk_id_bureau,
       if(NOT isnan(amt_credit_sum), amt_credit_sum, 0) AS amt_credit_sum,
       if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0) AS amt_credit_sum_debt,
       if(NOT isnan(cnt_credit_prolong), cnt_credit_prolong, 0) AS cnt_credit_prolong
FROM bureau
