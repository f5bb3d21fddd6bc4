WITH flagged AS (
    SELECT EXISTS (FROM bureau h WHERE h.sk_id_curr = a.sk_id_curr) AS has_bureau,
           EXISTS (FROM previous_application h WHERE h.sk_id_curr = a.sk_id_curr) AS has_previous,
           EXISTS (FROM pos_cash_balance h WHERE h.sk_id_curr = a.sk_id_curr) AS has_pos,
           EXISTS (FROM credit_card_balance h WHERE h.sk_id_curr = a.sk_id_curr) AS has_card,
           EXISTS (FROM installments_payments h WHERE h.sk_id_curr = a.sk_id_curr) AS has_payments,
           target
    FROM application_train a
)
SELECT * EXCLUDE (target), count(*) AS applicants, sum(target)::BIGINT AS defaults, avg(target) AS default_rate
FROM flagged
GROUP BY ALL
