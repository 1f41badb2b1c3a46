WITH {{partner_series}}
SELECT tp_code, min(ds) AS first_ds, max(ds) AS last_ds, count(*) AS n_hours FROM series GROUP BY 1
