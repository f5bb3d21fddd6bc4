WITH scores AS (
    SELECT *, list_avg([if(isnan(s), NULL, s) FOR s IN [ext_source_1, ext_source_2, ext_source_3]]) AS score
    FROM application_train
), points AS (
    SELECT row_number() OVER (ORDER BY score) AS point,
           score AS threshold,
           sum(sum(1 - target)) OVER (ORDER BY score) / sum(sum(1 - target)) OVER () AS fpr,
           sum(sum(target)) OVER (ORDER BY score) / sum(sum(target)) OVER () AS tpr
    FROM scores
    WHERE score IS NOT NULL
    GROUP BY score
    QUALIFY NOT isnan(fpr + tpr)
)
SELECT * FROM points
UNION ALL
SELECT 0, NULL, 0, 0 FROM points WHERE point = 1
