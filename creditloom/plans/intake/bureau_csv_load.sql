WITH split AS (
    SELECT line_id,
           [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS texts
    FROM bureau_csv_lines
    WHERE line_no <> 1 AND regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){0,9}')
), known AS (
    SELECT line_id, [CASE WHEN t NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '<NA>')
               THEN t END
                     FOR t IN texts] AS f
    FROM split
)
SELECT line_id,
       try_cast(f[1] AS BIGINT) AS sk_id_bureau,
       try_cast(f[2] AS BIGINT) AS sk_id_curr,
       f[3] AS credit_active,
       f[4] AS credit_currency,
       f[5] AS credit_type,
       try_cast(f[6] AS BIGINT) AS days_credit,
       try_cast(f[7] AS DOUBLE) AS days_credit_enddate,
       try_cast(f[8] AS DOUBLE) AS amt_credit_sum,
       try_cast(f[9] AS DOUBLE) AS amt_credit_sum_debt,
       try_cast(f[10] AS DOUBLE) AS cnt_credit_prolong
FROM known
WHERE f[1] IS NOT NULL
  AND list_bool_and([t IS NULL OR (regexp_full_match(t, '[+-]?[0-9]+') AND try_cast(t AS BIGINT) IS NOT NULL)
                     FOR t IN [f[1], f[2], f[6]]])
  AND list_bool_and([t IS NULL OR (regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                   AND coalesce(isfinite(try_cast(t AS DOUBLE)), false))
                     FOR t IN [f[7], f[8], f[9], f[10]]])
