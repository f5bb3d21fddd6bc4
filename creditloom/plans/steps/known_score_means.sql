SELECT sk_id_curr, list_avg([if(isnan(s), NULL, s) FOR s IN [ext_source_1, ext_source_2, ext_source_3]]) AS mean_score
FROM application_train
