SELECT sk_id_curr,
       if(isnan(ext_source_1), NULL, ext_source_1) AS ext_source_1,
       if(isnan(ext_source_2), NULL, ext_source_2) AS ext_source_2,
       if(isnan(ext_source_3), NULL, ext_source_3) AS ext_source_3,
       COLUMNS('flag_document')
FROM application_train
