-- The AUC comes from the rank sum of the defaulters, tied scores sharing their mean rank.
WITH scores AS (
    SELECT *, list_avg([if(isnan(s), NULL, s) FOR s IN [ext_source_1, ext_source_2, ext_source_3]]) AS score
    FROM application_train
), ranked AS (
    SELECT *, (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS mean_rank
    FROM scores
    WINDOW by_risk AS (PARTITION BY name_contract_type ORDER BY score DESC NULLS LAST)
)
SELECT name_contract_type,
       count(score) FILTER (target = 1) AS positives,
       count(score) FILTER (target = 0) AS negatives,
       (sum(mean_rank) FILTER (target = 1 AND score IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM ranked
GROUP BY name_contract_type
