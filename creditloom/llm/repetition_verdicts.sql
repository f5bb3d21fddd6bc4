WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), words AS (
    SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
), ahead AS (
    SELECT doc_id, place, list(word) OVER (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 9 FOLLOWING) AS ten
    FROM words
), ngrams AS (
    SELECT doc_id, width, place, place > min(place) OVER same AS not_first
    FROM (SELECT *, unnest([3, 5, 6, 7, 8, 9, 10]) AS width FROM ahead)
    WHERE len(ten) >= width
    WINDOW same AS (PARTITION BY doc_id, array_to_string(ten[1:width], ' '))
    QUALIFY count(*) OVER same > 1
), covered AS (
    SELECT DISTINCT doc_id, width, unnest(range(place, place + width)) AS place FROM ngrams WHERE width = 3 OR not_first
), coverage AS (
    SELECT doc_id, map(list(width), list(amount)) AS amounts
    FROM (
        SELECT doc_id, width, sum(if(width = 3, 1, length(word)))::BIGINT AS amount
        FROM covered JOIN words USING (doc_id, place)
        GROUP BY ALL
    )
    GROUP BY doc_id
), lines AS (
    SELECT doc_id, sum(copies - 1)::BIGINT AS repeats, sum((copies - 1) * chars) AS chars
    FROM (
        SELECT doc_id, count(*) AS copies, length(regexp_replace(line, '[\x20\x09-\x0D]', '', 'g')) AS chars
        FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
        GROUP BY doc_id, line
    )
    WHERE chars > 0
    GROUP BY doc_id
), measures AS (
    SELECT doc_id, len(words) AS n_words,
           length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
           len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
           coalesce(repeats, 0) AS n_dup_lines,
           coalesce(amounts[3], 0) AS n_repeat_words,
           n_words < 50 OR 100 * n_repeat_words > 50 * n_words AS base_failed,
           [coalesce(chars, 0)] || [coalesce(amounts[width], 0) FOR width IN [5, 6, 7, 8, 9, 10]] AS repeated,
           [amount / greatest(word_chars, 1) FOR amount IN repeated] AS shares,
           [0.2, 0.15, 0.14, 0.13, 0.12, 0.11, 0.10] AS limits
    FROM texts LEFT JOIN coverage USING (doc_id) LEFT JOIN lines USING (doc_id)
)
SELECT * EXCLUDE (repeated, shares, limits),
       NOT base_failed AND NOT list_bool_or([shares[n] > limits[n] AND repeated[n] > 120 FOR n IN range(1, 8)]) AS kept,
       shares[1] AS dup_line_share, shares[2] AS dup_5gram_share, shares[3] AS dup_6gram_share,
       shares[4] AS dup_7gram_share, shares[5] AS dup_8gram_share, shares[6] AS dup_9gram_share,
       shares[7] AS dup_10gram_share
FROM measures
