SELECT sk_id_bureau,
       abs(days_credit) // 365 AS years_old,
       trunc(if(isnan(days_credit_enddate), NULL, days_credit_enddate) / 365)::BIGINT AS years_to_end
FROM bureau
