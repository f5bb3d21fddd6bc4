WITH split AS (
    SELECT file_name,
           line_no = 1 OR line_text = '' AS skipped,
           regexp_full_match(line_text, '("([^"]|"")*"|[^",]*)(,("([^"]|"")*"|[^",]*))*') AS well_quoted,
           [CASE WHEN starts_with(f, '"') THEN replace(f[2:-2], '""', '"') ELSE f END
            FOR f IN regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^",]*)', 1)] AS texts
    FROM bureau_csv_lines
), known AS (
    SELECT *, [CASE WHEN t NOT IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', '#N/A', '<NA>') THEN t END
               FOR t IN texts] AS f
    FROM split
), judged AS (
    SELECT file_name, CASE
        WHEN skipped THEN 'skipped'
        WHEN NOT well_quoted THEN 'bad_quoting'
        WHEN len(f) > 10 THEN 'extra_fields'
        WHEN len([t FOR t IN [f[1], f[2], f[6]]
                  IF t IS NOT NULL AND NOT (regexp_full_match(t, '[+-]?[0-9]+')
                      AND try_cast(t AS BIGINT) IS NOT NULL)]) > 0
          OR len([t FOR t IN f[7:10]
                  IF t IS NOT NULL AND NOT (regexp_full_match(t, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                                            AND coalesce(isfinite(try_cast(t AS DOUBLE)), false))]) > 0
            THEN 'bad_number'
        WHEN f[1] IS NULL THEN 'missing_id'
        ELSE 'accepted' END AS verdict
    FROM known
)
SELECT file_name,
       count(*) AS line_count,
       count(*) FILTER (verdict = 'skipped') AS skipped,
       count(*) FILTER (verdict = 'bad_quoting') AS bad_quoting,
       count(*) FILTER (verdict = 'extra_fields') AS extra_fields,
       count(*) FILTER (verdict = 'bad_number') AS bad_number,
       count(*) FILTER (verdict = 'missing_id') AS missing_id,
       count(*) FILTER (verdict = 'accepted') AS accepted
FROM judged
GROUP BY file_name
