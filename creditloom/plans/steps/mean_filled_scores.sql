SELECT sk_id_curr,
       coalesce(ext_source_1, avg(ext_source_1) OVER ()) AS ext_source_1,
       coalesce(ext_source_2, avg(ext_source_2) OVER ()) AS ext_source_2,
       coalesce(ext_source_3, avg(ext_source_3) OVER ()) AS ext_source_3
FROM (SELECT sk_id_curr, if(isnan(COLUMNS('^ext_')), NULL, COLUMNS('^ext_')) FROM application_train)
