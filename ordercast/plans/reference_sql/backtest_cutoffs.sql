WITH {{partner_series}}, {{cutoffs}}
SELECT tp_code, cutoff FROM cutoffs
