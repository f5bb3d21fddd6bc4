WITH applications AS (
    SELECT split, COLUMNS('^(sk|target|name|code)'),
           if(isnan(COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_')), NULL,
               COLUMNS('^(amt|cnt|days|def|ext|flag|obs|own)_'))
    FROM (SELECT 'train' AS split, * FROM application_train
          UNION ALL BY NAME
          SELECT 'test' AS split, * FROM application_test)
)
SELECT split, sk_id_curr,
       amt_req_credit_bureau_hour + amt_req_credit_bureau_day + amt_req_credit_bureau_week
           + amt_req_credit_bureau_mon + amt_req_credit_bureau_qrt + amt_req_credit_bureau_year AS total_no_enquiry,
       obs_30_cnt_social_circle + obs_60_cnt_social_circle AS tot_soc_obs_dpd,
       def_30_cnt_social_circle + def_60_cnt_social_circle AS tot_soc_def_dpd,
       coalesce(list_sum(list_value(*COLUMNS('flag_document'))), 0)::BIGINT AS total_docs_submitted
FROM applications
