WITH cells AS (
    SELECT sk_id_curr, loans, unnest(['ca__' || credit_active, 'cu__' || credit_currency, 'ty__' || credit_type])
               AS feature
    FROM (SELECT *, count(*) OVER (PARTITION BY sk_id_curr) AS loans FROM bureau)
)
SELECT sk_id_curr, feature, count(*) / loans AS share
FROM cells
WHERE sk_id_curr IS NOT NULL AND feature IS NOT NULL
GROUP BY sk_id_curr, feature, loans
