-- The AUC comes from the rank sum of the defaulters, tied scores sharing their mean rank.
WITH scores AS (
    SELECT sk_id_curr, target, score_name, score
    FROM application_train
    UNPIVOT (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
    WHERE NOT isnan(score)
), folded AS (
    SELECT *, unnest([0, ('0x' || md5('546789:' || sk_id_curr)[:8])::BIGINT % 5 + 1]) AS fold FROM scores
), ranked AS (
    SELECT *, (rank() OVER by_risk + count(*) OVER by_risk) / 2 AS mean_rank
    FROM folded
    WINDOW by_risk AS (PARTITION BY score_name, fold ORDER BY score DESC)
), lines AS (
    SELECT *, unnest([0, 1, 2, 3, 4, 5]) AS fold
    FROM (SELECT unnest(['ext_source_1', 'ext_source_2', 'ext_source_3']) AS score_name)
), aucs AS (
    SELECT score_name, lines.fold, count(score) AS row_count,
           (sum(mean_rank * target) - sum(target) * (sum(target) + 1) / 2)
               / nullif(sum(target) * sum(1 - target), 0) AS auc
    FROM lines LEFT JOIN ranked USING (score_name, fold)
    GROUP BY score_name, lines.fold
)
SELECT *, CASE WHEN fold = 0 THEN stddev_pop(auc) FILTER (fold > 0) OVER (PARTITION BY score_name) END AS auc_std
FROM aucs
