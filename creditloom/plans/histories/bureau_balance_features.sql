WITH loans AS (
    SELECT sk_id_bureau, avg(months_balance) AS mean_month, count(months_balance) AS months, count(*) AS all_rows
    FROM bureau_balance
    GROUP BY sk_id_bureau
), with_status AS (
    SELECT sk_id_bureau, status, count(*) AS status_rows FROM bureau_balance GROUP BY sk_id_bureau, status
), slots AS (
    SELECT *, unnest((SELECT list(DISTINCT status) FROM bureau_balance WHERE status IS NOT NULL)) AS status FROM loans
)
SELECT sk_id_bureau, 'avg_buro_months_balance' AS feature, mean_month AS value FROM loans
UNION ALL
SELECT sk_id_bureau, 'avg_buro_buro_count', months FROM loans
UNION ALL
SELECT sk_id_bureau, 'avg_buro_buro_bal_status_' || status, coalesce(status_rows, 0) / all_rows
FROM slots LEFT JOIN with_status USING (sk_id_bureau, status)
