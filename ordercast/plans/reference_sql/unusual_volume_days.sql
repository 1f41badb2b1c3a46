WITH {{partner_series}},
daily AS (SELECT tp_code, CAST(ds AS DATE) AS day, CAST(sum(y) AS BIGINT) AS y FROM series GROUP BY 1, 2),
first_days AS (SELECT tp_code, min(day) AS day FROM daily GROUP BY 1),
grid AS (SELECT f.tp_code, CAST(unnest(generate_series(CAST(f.day AS TIMESTAMP), CAST((SELECT max(day) FROM daily) AS TIMESTAMP), INTERVAL 1 DAY)) AS DATE) AS day
         FROM first_days f),
filled AS (SELECT g.tp_code, g.day, coalesce(d.y, 0) AS y FROM grid g LEFT JOIN daily d USING (tp_code, day)),
base AS (SELECT a.tp_code, a.day, a.y, sum(b.y) AS total, sum(b.y * b.y) AS squares
         FROM filled a JOIN filled b ON a.tp_code = b.tp_code AND a.day - b.day IN (7, 14, 21, 28, 35, 42, 49, 56)
         GROUP BY 1, 2, 3 HAVING count(*) = 8)
SELECT tp_code, day, CAST(y AS DOUBLE) AS y, total / 8.0 AS expected, sqrt(8 * squares - total * total) / 8.0 AS spread,
       (8 * y - total) * (8 * y - total) > 9 * greatest(8 * squares - total * total, 64) AS is_unusual
FROM base
