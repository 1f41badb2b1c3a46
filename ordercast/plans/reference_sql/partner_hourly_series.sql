WITH {{partner_series}}
SELECT tp_code, ds, y FROM series
