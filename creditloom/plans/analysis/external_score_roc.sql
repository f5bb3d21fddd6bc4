WITH scores AS (
    SELECT sk_id_curr, target, score_name, score
    FROM application_train
    UNPIVOT (score FOR score_name IN (ext_source_1, ext_source_2, ext_source_3))
    WHERE NOT isnan(score)
), flagged AS (
    SELECT score_name, score AS threshold, sum(target) AS p, sum(1 - target) AS n,
           sum(p) OVER up_to AS tp, sum(n) OVER up_to AS fp, sum(p) OVER whole AS positives,
           sum(n) OVER whole AS negatives
    FROM scores
    GROUP BY score_name, score
    WINDOW whole AS (PARTITION BY score_name), up_to AS (PARTITION BY score_name ORDER BY score)
), kept AS (
    SELECT *
    FROM flagged
    WHERE positives > 0 AND negatives > 0
    WINDOW rising AS (PARTITION BY score_name ORDER BY threshold)
    QUALIFY row_number() OVER rising = 1 OR (p, n) IS DISTINCT FROM lead((p, n)) OVER rising
)
SELECT score_name, row_number() OVER (PARTITION BY score_name ORDER BY threshold) AS point,
       threshold, fp / negatives AS fpr, tp / positives AS tpr
FROM kept
UNION ALL
SELECT DISTINCT score_name, 0, NULL, 0, 0 FROM kept
