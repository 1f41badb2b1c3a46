WITH {{partner_series}}, {{folds}}
SELECT tp_code, cutoff, ds, y, n_train FROM folds
