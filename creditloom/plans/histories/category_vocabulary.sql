WITH cells AS (
    SELECT 'bureau_balance' AS table_name, 'status' AS column_name, status AS category, 'buro_bal_status_' AS prefix
    FROM bureau_balance
    UNION ALL SELECT 'bureau', 'credit_active', credit_active, 'ca__' FROM bureau
    UNION ALL SELECT 'bureau', 'credit_currency', credit_currency, 'cu__' FROM bureau
    UNION ALL SELECT 'bureau', 'credit_type', credit_type, 'ty__' FROM bureau
    UNION ALL
    SELECT 'previous_application', column_name, category, column_name || '_'
    FROM previous_application
    UNPIVOT (category FOR column_name IN (
        name_contract_type, name_contract_status, name_portfolio, name_yield_group, product_combination, channel_type))
    UNION ALL SELECT 'pos_cash_balance', 'name_contract_status', name_contract_status, '' FROM pos_cash_balance
    UNION ALL
    SELECT 'credit_card_balance', 'name_contract_status', name_contract_status, 'cc_bal_status__'
    FROM credit_card_balance
)
SELECT table_name, column_name, category,
       (row_number() OVER (PARTITION BY table_name, column_name ORDER BY category) - 1)::INT AS position,
       prefix || category AS indicator,
       count(*) AS row_count
FROM cells
WHERE category IS NOT NULL
GROUP BY table_name, column_name, category, prefix
