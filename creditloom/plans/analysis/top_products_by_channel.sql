SELECT channel_type,
       (row_number() OVER (PARTITION BY channel_type ORDER BY avg(amt_credit) DESC, product_combination))::INT
           AS position,
       product_combination,
       count(*) AS row_count,
       avg(amt_credit) AS mean_credit
FROM previous_application
WHERE channel_type IS NOT NULL AND product_combination IS NOT NULL AND NOT isnan(amt_credit)
GROUP BY channel_type, product_combination
QUALIFY position <= 3
