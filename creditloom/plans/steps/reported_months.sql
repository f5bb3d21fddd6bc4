SELECT sk_id_bureau, count(months_balance) AS months_balance, count(status) AS status
FROM bureau_balance
GROUP BY sk_id_bureau
