WITH {{partner_series}},
last AS (SELECT tp_code, max(ds) AS last_ds FROM series GROUP BY 1)
SELECT tp_code, ds, false AS is_future FROM series
UNION ALL
SELECT tp_code, unnest(generate_series(last_ds + INTERVAL 1 HOUR, last_ds + INTERVAL 500 HOUR, INTERVAL 1 HOUR)), true
FROM last
