WITH parents AS (
    SELECT 'sk_id_curr' AS column_name, sk_id_curr AS id FROM application_train
    UNION SELECT 'sk_id_curr', sk_id_curr FROM application_test
    UNION SELECT 'sk_id_bureau', sk_id_bureau FROM bureau
    UNION SELECT 'sk_id_prev', sk_id_prev FROM previous_application
), pointers AS (
    SELECT 'bureau' AS table_name, 'sk_id_curr' AS column_name, sk_id_curr AS id FROM bureau
    UNION ALL SELECT 'previous_application', 'sk_id_curr', sk_id_curr FROM previous_application
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_curr', sk_id_curr FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'sk_id_curr', sk_id_curr FROM credit_card_balance
    UNION ALL SELECT 'installments_payments', 'sk_id_curr', sk_id_curr FROM installments_payments
    UNION ALL SELECT 'bureau_balance', 'sk_id_bureau', sk_id_bureau FROM bureau_balance
    UNION ALL SELECT 'pos_cash_balance', 'sk_id_prev', sk_id_prev FROM pos_cash_balance
    UNION ALL SELECT 'credit_card_balance', 'sk_id_prev', sk_id_prev FROM credit_card_balance
    UNION ALL SELECT 'installments_payments', 'sk_id_prev', sk_id_prev FROM installments_payments
), links (table_name, column_name) AS (
    VALUES ('bureau', 'sk_id_curr'), ('previous_application', 'sk_id_curr'), ('pos_cash_balance', 'sk_id_curr'),
           ('credit_card_balance', 'sk_id_curr'), ('installments_payments', 'sk_id_curr'),
           ('bureau_balance', 'sk_id_bureau'), ('pos_cash_balance', 'sk_id_prev'),
           ('credit_card_balance', 'sk_id_prev'), ('installments_payments', 'sk_id_prev')
)
SELECT l.table_name,
       l.column_name,
       count(c.table_name) AS row_count,
       count(c.table_name) - count(c.id) AS null_rows,
       count(c.id) - count(p.id) AS orphan_rows,
       count(DISTINCT c.id) - count(DISTINCT p.id) AS orphan_keys,
       (SELECT count(*) FROM parents WHERE column_name = l.column_name) - count(DISTINCT p.id) AS childless_parents
FROM links l
LEFT JOIN pointers c ON c.table_name = l.table_name AND c.column_name = l.column_name
LEFT JOIN parents p ON p.column_name = c.column_name AND p.id = c.id
GROUP BY l.table_name, l.column_name
