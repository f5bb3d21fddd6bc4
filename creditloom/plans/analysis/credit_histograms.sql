WITH cells AS (
    SELECT 'days_credit' AS column_name, days_credit::DOUBLE AS value, 100 AS width FROM bureau
    UNION ALL SELECT 'amt_credit_sum', amt_credit_sum, 100000 FROM bureau
    UNION ALL SELECT 'amt_credit', amt_credit, 100000 FROM application_train
)
SELECT column_name,
       (floor(value / width) * width)::BIGINT AS bin_start,
       count(*) AS row_count,
       count(*) / sum(count(*)) OVER (PARTITION BY column_name) AS share,
       count(*) = max(count(*)) OVER (PARTITION BY column_name) AS is_peak
FROM cells
WHERE NOT isnan(value)
GROUP BY column_name, bin_start
