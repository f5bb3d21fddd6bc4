SELECT sk_id_curr, column_name || '_' || category AS feature, count(*) / all_rows AS share
FROM (SELECT *, count(*) OVER (PARTITION BY sk_id_curr) AS all_rows FROM previous_application)
UNPIVOT (category FOR column_name IN (
    name_contract_type, name_contract_status, name_portfolio, name_yield_group, product_combination, channel_type))
WHERE sk_id_curr IS NOT NULL
GROUP BY sk_id_curr, column_name, category, all_rows
