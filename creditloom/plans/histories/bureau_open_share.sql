SELECT sk_id_curr, avg(CASE WHEN days_credit_enddate < 0 AND NOT isnan(days_credit_enddate) THEN 0 ELSE 1 END)
           AS credit_enddate_percentage
FROM bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
