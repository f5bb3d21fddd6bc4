SELECT sk_id_bureau, sk_id_curr, days_credit,
       if(isnan(days_credit_enddate), NULL, days_credit_enddate) AS days_credit_enddate FROM bureau
