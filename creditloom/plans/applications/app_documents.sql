WITH applications AS (
    SELECT 'train' AS split, * FROM application_train
    UNION ALL BY NAME
    SELECT 'test' AS split, * FROM application_test
)
SELECT split, sk_id_curr,
       coalesce(list_sum(list_value(*COLUMNS('flag_document'))), 0)::BIGINT AS total_docs_submitted
FROM applications
