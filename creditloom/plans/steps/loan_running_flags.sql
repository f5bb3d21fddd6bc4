SELECT sk_id_bureau, credit_active,
       CASE WHEN days_credit_enddate < 0 AND NOT isnan(days_credit_enddate) THEN 0 ELSE 1 END AS is_running FROM bureau
