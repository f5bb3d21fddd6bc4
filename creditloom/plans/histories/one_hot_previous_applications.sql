WITH tagged AS (
    SELECT sk_id_prev, sk_id_curr,
           ['1' || name_contract_type, '2' || name_contract_status, '3' || name_portfolio,
            '4' || name_yield_group, '5' || product_combination, '6' || channel_type] AS tags
    FROM previous_application
), with_slots AS (
    SELECT *, (SELECT list_sort(list_distinct(flatten(list(tags)))) FROM tagged) AS slots FROM tagged
)
SELECT sk_id_prev, sk_id_curr, [list_contains(tags, slot)::INT FOR slot IN slots] AS indicators
FROM with_slots
