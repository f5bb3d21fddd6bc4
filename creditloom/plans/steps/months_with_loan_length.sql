SELECT *, count(months_balance) OVER (PARTITION BY sk_id_bureau) AS buro_count FROM bureau_balance
