WITH tagged AS (
    SELECT sk_id_bureau, ['1' || credit_active, '2' || credit_currency, '3' || credit_type] AS tags FROM bureau
), with_slots AS (
    SELECT *, (SELECT list_sort(list_distinct(flatten(list(tags)))) FROM tagged) AS slots FROM tagged
)
SELECT sk_id_bureau, [list_contains(tags, slot)::INT FOR slot IN slots] AS indicators
FROM with_slots
