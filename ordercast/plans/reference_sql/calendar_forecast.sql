WITH {{partner_series}},
last AS (SELECT tp_code, max(ds) AS last_ds FROM series GROUP BY 1),
frame AS (
  SELECT tp_code, ds FROM series
  UNION ALL
  SELECT tp_code, unnest(generate_series(last_ds + INTERVAL 1 HOUR, last_ds + INTERVAL 500 HOUR, INTERVAL 1 HOUR))
  FROM last),
cell AS (SELECT tp_code, dayofweek(ds) AS dow, month(ds) AS mon, hour(ds) AS h,
                avg(y) AS m, stddev_pop(y) AS sd FROM series GROUP BY 1, 2, 3, 4),
overall AS (SELECT tp_code, avg(y) AS m, stddev_pop(y) AS sd FROM series GROUP BY 1)
SELECT f.tp_code, f.ds, s.y,
       CASE WHEN c.m IS NOT NULL THEN c.m ELSE o.m END AS yhat,
       CASE WHEN c.m IS NOT NULL THEN c.sd ELSE o.sd END AS yhat_sd
FROM frame f
LEFT JOIN cell c ON c.tp_code = f.tp_code AND c.dow = dayofweek(f.ds) AND c.mon = month(f.ds) AND c.h = hour(f.ds)
LEFT JOIN overall o ON o.tp_code = f.tp_code
LEFT JOIN series s ON s.tp_code = f.tp_code AND s.ds = f.ds
