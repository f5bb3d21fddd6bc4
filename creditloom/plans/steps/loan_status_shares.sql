SELECT sk_id_bureau, 'buro_bal_status_' || status AS feature, count(*) / all_rows AS share
FROM (SELECT *, count(*) OVER (PARTITION BY sk_id_bureau) AS all_rows FROM bureau_balance)
WHERE status IS NOT NULL
GROUP BY sk_id_bureau, status, all_rows
