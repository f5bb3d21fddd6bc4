WITH names AS (
    SELECT unnest(['amt_annuity', 'amt_credit', 'amt_goods_price', 'amt_income_total', 'days_birth',
                   'ext_source_1', 'ext_source_2', 'ext_source_3', 'target']) AS name
), cells AS (
    SELECT sk_id_curr, name, value
    FROM application_train
    UNPIVOT (value FOR name IN (amt_annuity, amt_credit, amt_goods_price, amt_income_total, days_birth,
                                ext_source_1, ext_source_2, ext_source_3, target))
    WHERE NOT isnan(value)
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS pair_count,
           CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1 THEN corr(a.value, b.value) END
               AS correlation
    FROM cells a JOIN cells b USING (sk_id_curr)
    GROUP BY a.name, b.name
)
SELECT a.name AS column_a, b.name AS column_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM names a
JOIN names b ON a.name < b.name
LEFT JOIN measured ON column_a = a.name AND column_b = b.name
