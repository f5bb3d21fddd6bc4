SELECT sk_id_curr, avg(if(NOT isnan(cnt_credit_prolong), cnt_credit_prolong, 0)) AS avg_creditdays_prolonged
FROM bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
