SELECT code_gender,
       (floor(amt_income_total / 25000) * 25000)::BIGINT AS bin_start,
       count(*) AS applicants,
       count(*) / sum(count(*)) OVER (PARTITION BY code_gender) AS share
FROM application_train
WHERE NOT isnan(amt_income_total)
GROUP BY code_gender, bin_start
