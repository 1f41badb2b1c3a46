WITH {{partner_series}},
b AS (SELECT tp_code, min(ds) AS lo, max(ds) AS hi FROM series GROUP BY 1),
g AS (SELECT tp_code, unnest(generate_series(lo, hi, INTERVAL 1 HOUR)) AS ds FROM b)
SELECT g.tp_code, g.ds, coalesce(s.y, 0.0) AS y, s.y IS NOT NULL AS is_observed
FROM g LEFT JOIN series s ON s.tp_code = g.tp_code AND s.ds = g.ds
