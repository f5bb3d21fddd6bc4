WITH split AS (
    SELECT file_name,
           [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS texts,
           unnest(range(1, 11)) AS position
    FROM bureau_csv_lines
    WHERE line_no <> 1 AND line_text <> ''
      AND regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*)){0,9}')
), cells AS (
    SELECT file_name, position,
           CASE WHEN texts[position] NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '<NA>')
                THEN texts[position] END AS t
    FROM split
)
SELECT file_name,
       position::INT AS position,
       count(*) AS records,
       count(*) - count(t) AS missing_count,
       CASE WHEN bool_and(try_cast(t AS BIGINT) IS NOT NULL AND regexp_full_match(t, '[+-]?[0-9]+')) THEN 'bigint'
            WHEN bool_and(t IS NULL OR (regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                        AND coalesce(isfinite(try_cast(t AS DOUBLE)), false))) THEN 'double'
            ELSE 'string' END AS inferred_type
FROM cells
GROUP BY file_name, position
