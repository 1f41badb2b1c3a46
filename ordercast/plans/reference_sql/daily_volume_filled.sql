WITH {{partner_series}},
sums AS (SELECT tp_code, CAST(date_trunc('day', ds) AS DATE) AS bucket, sum(y) AS y FROM series GROUP BY 1, 2),
b AS (SELECT tp_code, min(bucket) AS lo, max(bucket) AS hi FROM sums GROUP BY 1),
g AS (SELECT tp_code, CAST(unnest(generate_series(CAST(lo AS TIMESTAMP), CAST(hi AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS bucket FROM b)
SELECT g.tp_code, g.bucket, coalesce(s.y, 0.0) AS y
FROM g LEFT JOIN sums s ON s.tp_code = g.tp_code AND s.bucket = g.bucket
