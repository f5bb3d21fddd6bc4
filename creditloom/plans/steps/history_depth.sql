WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
)
SELECT sk_id_curr, split,
       (SELECT nullif(count(*), 0) FROM bureau h WHERE h.sk_id_curr = a.sk_id_curr) AS bureau_rows,
       (SELECT nullif(count(*), 0) FROM previous_application h WHERE h.sk_id_curr = a.sk_id_curr)
           AS previous_application_rows,
       (SELECT nullif(count(*), 0) FROM pos_cash_balance h WHERE h.sk_id_curr = a.sk_id_curr) AS pos_cash_balance_rows,
       (SELECT nullif(count(*), 0) FROM credit_card_balance h WHERE h.sk_id_curr = a.sk_id_curr)
           AS credit_card_balance_rows,
       (SELECT nullif(count(*), 0) FROM installments_payments h WHERE h.sk_id_curr = a.sk_id_curr)
           AS installments_payments_rows
FROM applications a
