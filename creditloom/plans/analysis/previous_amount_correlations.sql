WITH pairs (column_a, column_b) AS (
    VALUES ('amt_application', 'amt_credit'), ('amt_application', 'amt_annuity'),
           ('amt_application', 'amt_goods_price'),
           ('amt_credit', 'amt_annuity'), ('amt_credit', 'amt_goods_price'), ('amt_annuity', 'amt_goods_price')
), cells AS MATERIALIZED (
    SELECT row_no, name, value
    FROM (SELECT *, row_number() OVER () AS row_no FROM previous_application)
    UNPIVOT (value FOR name IN (amt_application, amt_credit, amt_annuity, amt_goods_price))
    WHERE NOT isnan(value)
), measured AS (
    SELECT a.name AS column_a, b.name AS column_b, count(*) AS pair_count,
           CASE WHEN count(DISTINCT a.value) > 1 AND count(DISTINCT b.value) > 1 THEN corr(a.value, b.value) END
               AS correlation
    FROM cells a JOIN cells b USING (row_no)
    GROUP BY a.name, b.name
)
SELECT column_a, column_b, coalesce(pair_count, 0) AS pair_count, correlation
FROM pairs LEFT JOIN measured USING (column_a, column_b)
