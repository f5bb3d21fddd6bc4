SELECT sk_id_curr, count(DISTINCT credit_type) AS credit_type, count(DISTINCT credit_currency) AS credit_currency
FROM bureau
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr
