SELECT sk_id_prev, sk_id_curr, days_decision,
       row_number() OVER oldest_first AS position,
       coalesce(days_decision - lag(days_decision) OVER oldest_first, 0) AS days_since_last
FROM (SELECT DISTINCT sk_id_prev, sk_id_curr, days_decision FROM previous_application WHERE sk_id_curr IS NOT NULL)
WINDOW oldest_first AS (PARTITION BY sk_id_curr ORDER BY days_decision NULLS LAST, sk_id_prev)
