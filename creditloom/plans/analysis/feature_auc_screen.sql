-- The AUC comes from the rank sum of the defaulters, tied values sharing their mean rank.
WITH names AS (
    SELECT column_name
    FROM (DESCRIBE application_train)
    WHERE column_type <> 'VARCHAR' AND column_name NOT IN ('sk_id_curr', 'target')
), cells AS (
    SELECT target, column_name, if(isnan(value), NULL, value) AS value
    FROM (SELECT target, COLUMNS('^(cnt|amt|days|own|ext|obs|def|flag)_')::DOUBLE FROM application_train)
    UNPIVOT INCLUDE NULLS (value FOR column_name IN (COLUMNS(* EXCLUDE (target))))
), ranked AS (
    SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank
    FROM cells
    WINDOW rising AS (PARTITION BY column_name ORDER BY value NULLS LAST)
)
SELECT column_name,
       count(target) - count(value) AS missing_count,
       count(value) FILTER (target = 1) AS positives,
       count(value) FILTER (target = 0) AS negatives,
       (sum(mean_rank) FILTER (target = 1 AND value IS NOT NULL) - positives * (positives + 1) / 2)
           / nullif(positives * negatives, 0) AS auc
FROM names LEFT JOIN ranked USING (column_name)
GROUP BY column_name
