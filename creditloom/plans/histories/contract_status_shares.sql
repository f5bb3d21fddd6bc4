WITH months AS (
    SELECT 'pos_cash_balance' AS table_name, sk_id_curr, name_contract_status AS feature FROM pos_cash_balance
    UNION ALL
    SELECT 'credit_card_balance', sk_id_curr, 'cc_bal_cc_bal_status__' || name_contract_status FROM credit_card_balance
)
SELECT table_name, sk_id_curr, feature, count(*) / all_rows AS share
FROM (SELECT *, count(*) OVER (PARTITION BY table_name, sk_id_curr) AS all_rows FROM months)
WHERE sk_id_curr IS NOT NULL AND feature IS NOT NULL
GROUP BY table_name, sk_id_curr, feature, all_rows
