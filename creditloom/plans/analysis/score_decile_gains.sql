WITH scores AS (
    SELECT sk_id_curr, target, score_name, score
    FROM application_train
    UNPIVOT (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
    WHERE NOT isnan(score)
), ranked AS (
    SELECT *, 10 * (row_number() OVER (PARTITION BY score_name ORDER BY score, sk_id_curr) - 1)
              // count(*) OVER (PARTITION BY score_name) + 1 AS band
    FROM scores
)
SELECT score_name,
       band::INT AS decile,
       count(*) AS applicants,
       sum(target)::BIGINT AS defaults,
       min(score) AS min_score,
       max(score) AS max_score,
       avg(target) AS default_rate,
       sum(sum(target)) OVER (PARTITION BY score_name ORDER BY band)
           / nullif(sum(sum(target)) OVER (PARTITION BY score_name), 0) AS captured_share
FROM ranked
GROUP BY score_name, band
