SELECT sk_id_curr,
       count(*) AS loan_count,
       nullif(sum(if(NOT isnan(amt_credit_sum_debt), amt_credit_sum_debt, 0))
           / sum(if(NOT isnan(amt_credit_sum), amt_credit_sum, 0)), 'NaN') AS debt_credit_ratio,
       avg(CASE WHEN days_credit_enddate < 0 AND NOT isnan(days_credit_enddate) THEN 0 ELSE 1 END)
           AS credit_enddate_percentage,
       avg(if(NOT isnan(cnt_credit_prolong), cnt_credit_prolong, 0)) AS avg_creditdays_prolonged,
       coalesce(max(days_credit) - min(days_credit), 0) / count(*) AS days_diff
FROM bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
