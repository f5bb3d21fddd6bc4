WITH months AS (
    SELECT sk_id_bureau, months_balance, min(status) AS status
    FROM bureau_balance
    GROUP BY sk_id_bureau, months_balance
    HAVING count(DISTINCT status) = 1
)
SELECT a.status AS from_status, b.status AS to_status, count(*) AS moves,
       count(*) / sum(count(*)) OVER (PARTITION BY a.status) AS rate
FROM months a JOIN months b ON b.sk_id_bureau = a.sk_id_bureau AND b.months_balance = a.months_balance + 1
GROUP BY a.status, b.status
