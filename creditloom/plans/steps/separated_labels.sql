SELECT sk_id_curr, target FROM application_train
