-- The AUC comes from the rank sum of the defaulters, tied scores sharing their mean rank.
WITH scores AS (
    SELECT score_name, name_income_type, target, if(isnan(score), NULL, score) AS score
    FROM application_train
    UNPIVOT INCLUDE NULLS (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
), scoped AS (
    SELECT score_name, 'income_type' AS scope, name_income_type, target, score FROM scores
    UNION ALL SELECT score_name, 'all', NULL, target, score FROM scores
    UNION ALL SELECT unnest(['ext_source_1', 'ext_source_2', 'ext_source_3']), 'all', NULL, NULL, NULL
), ranked AS (
    SELECT *, (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS mean_rank
    FROM scoped
    WINDOW by_risk AS (PARTITION BY score_name, scope, name_income_type ORDER BY score DESC NULLS LAST)
)
SELECT score_name, scope, name_income_type,
       count(score) FILTER (target = 1) AS positives,
       count(score) FILTER (target = 0) AS negatives,
       (sum(mean_rank) FILTER (target = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY score_name, scope, name_income_type
