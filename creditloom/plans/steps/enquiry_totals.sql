WITH enquiries AS (
    SELECT sk_id_curr, [if(isnan(n), NULL, n) FOR n IN list_value(*COLUMNS('^amt_req_credit_bureau_'))] AS counts
    FROM application_train
)
SELECT sk_id_curr,
       CASE WHEN list_count(counts) = 6 THEN list_sum(counts) END AS all_enquiries,
       coalesce(list_sum(counts), 0) AS known_enquiries
FROM enquiries
